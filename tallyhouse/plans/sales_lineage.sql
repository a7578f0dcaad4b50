-- Per transaction on accepted sales lines: first and last delivery, last line, number of lines.
WITH d AS (SELECT delivery_id, header FROM delivery_log WHERE entity = 'sale'),
l AS (SELECT f.*, d.header FROM sale_feed f JOIN d USING (delivery_id)),
bad AS (SELECT DISTINCT delivery_id FROM l WHERE transaction_id IS NULL
       OR (list_contains(header, 'amount') AND amount IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)), false))
       OR (list_contains(header, 'timestamp') AND "timestamp" IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))),
ok AS (
    SELECT delivery_id FROM d
    WHERE delivery_id NOT IN (SELECT delivery_id FROM bad)
      AND len(list_filter(header, lambda h: h NOT IN ('transaction_id', 'product_id', 'customer_id', 'amount', 'timestamp'))) = 0
)
SELECT transaction_id, min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id,
       arg_max(line_no, (delivery_id, line_no)) AS last_line_no, count(*) AS lines
FROM sale_feed JOIN ok USING (delivery_id)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
