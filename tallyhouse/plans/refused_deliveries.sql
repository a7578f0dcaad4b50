-- Deliveries a staging load rejects: unknown header columns, and lines with a NULL key or an invalid listed cell.
WITH v AS (
    SELECT d.delivery_id, d.entity,
           list_filter(d.header, lambda h: h NOT IN ('product_id', 'product_name', 'category', 'price')) AS unknown_columns,
           (SELECT count(*) FROM (SELECT f.*, d.header AS header FROM product_feed f WHERE f.delivery_id = d.delivery_id)
            WHERE product_id IS NULL
       OR (list_contains(header, 'product_name') AND product_name IS NOT NULL
           AND length(product_name) + length(regexp_replace(product_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100)
       OR (list_contains(header, 'category') AND category IS NOT NULL
           AND length(category) + length(regexp_replace(category, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50)
       OR (list_contains(header, 'price') AND price IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(price), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)), false))) AS bad_lines
    FROM delivery_log d WHERE d.entity = 'product'
    UNION ALL
    SELECT d.delivery_id, d.entity,
           list_filter(d.header, lambda h: h NOT IN ('customer_id', 'name', 'region', 'signup_date')),
           (SELECT count(*) FROM (SELECT f.*, d.header AS header FROM customer_feed f WHERE f.delivery_id = d.delivery_id)
            WHERE customer_id IS NULL
       OR (list_contains(header, 'name') AND name IS NOT NULL
           AND length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100)
       OR (list_contains(header, 'region') AND region IS NOT NULL
           AND length(region) + length(regexp_replace(region, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50)
       OR (list_contains(header, 'signup_date') AND signup_date IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(signup_date), '%Y-%m-%d') IS NOT NULL, false)))
    FROM delivery_log d WHERE d.entity = 'customer'
    UNION ALL
    SELECT d.delivery_id, d.entity,
           list_filter(d.header, lambda h: h NOT IN ('transaction_id', 'product_id', 'customer_id', 'amount', 'timestamp')),
           (SELECT count(*) FROM (SELECT f.*, d.header AS header FROM sale_feed f WHERE f.delivery_id = d.delivery_id)
            WHERE transaction_id IS NULL
       OR (list_contains(header, 'amount') AND amount IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)), false))
       OR (list_contains(header, 'timestamp') AND "timestamp" IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)))
    FROM delivery_log d WHERE d.entity = 'sale'
)
SELECT delivery_id, entity, unknown_columns, bad_lines FROM v WHERE len(unknown_columns) > 0 OR bad_lines > 0
