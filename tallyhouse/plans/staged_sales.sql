-- Sales staging after applying every accepted sales delivery:
-- per key and column, the value of the last accepted line whose header lists it.
WITH deliveries AS (
    SELECT delivery_id, header FROM delivery_log WHERE entity = 'sale'
),
lines AS (
    SELECT f.*, d.header FROM sale_feed f JOIN deliveries d USING (delivery_id)
),
bad AS (
    SELECT DISTINCT delivery_id FROM lines
    WHERE transaction_id IS NULL
       OR (list_contains(header, 'amount') AND amount IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?')
                            AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)), false))
       OR (list_contains(header, 'timestamp') AND "timestamp" IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            AND try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
),
accepted AS (
    SELECT delivery_id, header FROM deliveries
    WHERE delivery_id NOT IN (SELECT delivery_id FROM bad)
      AND len(list_filter(header, lambda h: h NOT IN ('transaction_id', 'product_id', 'customer_id', 'amount', 'timestamp'))) = 0
),
upd AS (
    SELECT transaction_id,
           arg_max({'v': product_id}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'product_id')) AS product_id,
           arg_max({'v': customer_id}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'customer_id')) AS customer_id,
           arg_max({'v': TRY_CAST(trim(amount) AS DOUBLE)}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'amount')) AS amount,
           arg_max({'v': try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S')}, (delivery_id, line_no))
               FILTER (WHERE list_contains(header, 'timestamp')) AS "timestamp"
    FROM sale_feed JOIN accepted USING (delivery_id)
    GROUP BY transaction_id
)
SELECT s.transaction_id,
       CASE WHEN u.product_id IS NOT NULL THEN u.product_id.v ELSE s.product_id END AS product_id,
       CASE WHEN u.customer_id IS NOT NULL THEN u.customer_id.v ELSE s.customer_id END AS customer_id,
       CASE WHEN u.amount IS NOT NULL THEN u.amount.v ELSE s.amount END AS amount,
       CASE WHEN u."timestamp" IS NOT NULL THEN u."timestamp".v ELSE s."timestamp" END AS "timestamp"
FROM stage_sale s LEFT JOIN upd u ON s.transaction_id = u.transaction_id
UNION ALL
SELECT transaction_id, product_id.v, customer_id.v, amount.v, "timestamp".v
FROM upd WHERE transaction_id NOT IN (SELECT transaction_id FROM stage_sale)
