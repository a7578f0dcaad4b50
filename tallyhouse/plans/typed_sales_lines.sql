-- Sales lines typed by their delivery's header; valid is false when the key is NULL or a listed cell fails.
WITH d AS (
    SELECT delivery_id, header FROM delivery_log
    WHERE entity = 'sale'
      AND len(list_filter(header, lambda h: h NOT IN ('transaction_id', 'product_id', 'customer_id', 'amount', 'timestamp'))) = 0
),
l AS (
    SELECT f.delivery_id, f.line_no, f.transaction_id, f.product_id AS pid, f.customer_id AS cid,
           f.amount AS amt, f."timestamp" AS ts, d.header,
           CASE WHEN regexp_full_match(trim(f.amount), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(f.amount) AS DOUBLE))
                THEN TRY_CAST(trim(f.amount) AS DOUBLE) END AS amt_ok,
           CASE WHEN regexp_full_match(trim(f."timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(f."timestamp"), '%Y-%m-%d %H:%M:%S') END AS ts_ok
    FROM sale_feed f JOIN d USING (delivery_id)
)
SELECT delivery_id, line_no, transaction_id,
       CASE WHEN list_contains(header, 'product_id') THEN pid END AS product_id,
       CASE WHEN list_contains(header, 'customer_id') THEN cid END AS customer_id,
       CASE WHEN list_contains(header, 'amount') THEN amt_ok END AS amount,
       CASE WHEN list_contains(header, 'timestamp') THEN ts_ok END AS "timestamp",
       NOT (transaction_id IS NULL
            OR (list_contains(header, 'amount') AND amt IS NOT NULL AND amt_ok IS NULL)
            OR (list_contains(header, 'timestamp') AND ts IS NOT NULL AND ts_ok IS NULL)) AS valid
FROM l
