-- Every landed cell a staging load refuses, one row per failing cell.
WITH p AS (SELECT f.*, d.header FROM product_feed f JOIN delivery_log d ON d.delivery_id = f.delivery_id AND d.entity = 'product'),
c AS (SELECT f.*, d.header FROM customer_feed f JOIN delivery_log d ON d.delivery_id = f.delivery_id AND d.entity = 'customer'),
s AS (SELECT f.*, d.header FROM sale_feed f JOIN delivery_log d ON d.delivery_id = f.delivery_id AND d.entity = 'sale')
SELECT 'product' AS entity, delivery_id, line_no, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS value, 'null_key' AS rule FROM p WHERE product_id IS NULL
UNION ALL SELECT 'product', delivery_id, line_no, 'product_name', product_name, 'too_long' FROM p
    WHERE list_contains(header, 'product_name') AND length(product_name) + length(regexp_replace(product_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100
UNION ALL SELECT 'product', delivery_id, line_no, 'category', category, 'too_long' FROM p
    WHERE list_contains(header, 'category') AND length(category) + length(regexp_replace(category, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
UNION ALL SELECT 'product', delivery_id, line_no, 'price', price, 'not_number' FROM p
    WHERE list_contains(header, 'price') AND price IS NOT NULL
      AND NOT coalesce(regexp_full_match(trim(price), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)), false)
UNION ALL SELECT 'customer', delivery_id, line_no, 'customer_id', NULL, 'null_key' FROM c WHERE customer_id IS NULL
UNION ALL SELECT 'customer', delivery_id, line_no, 'name', name, 'too_long' FROM c
    WHERE list_contains(header, 'name') AND length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100
UNION ALL SELECT 'customer', delivery_id, line_no, 'region', region, 'too_long' FROM c
    WHERE list_contains(header, 'region') AND length(region) + length(regexp_replace(region, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
UNION ALL SELECT 'customer', delivery_id, line_no, 'signup_date', signup_date, 'not_date' FROM c
    WHERE list_contains(header, 'signup_date') AND signup_date IS NOT NULL
      AND NOT coalesce(regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(signup_date), '%Y-%m-%d') IS NOT NULL, false)
UNION ALL SELECT 'sale', delivery_id, line_no, 'transaction_id', NULL, 'null_key' FROM s WHERE transaction_id IS NULL
UNION ALL SELECT 'sale', delivery_id, line_no, 'amount', amount, 'not_number' FROM s
    WHERE list_contains(header, 'amount') AND amount IS NOT NULL
      AND NOT coalesce(regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)), false)
UNION ALL SELECT 'sale', delivery_id, line_no, 'timestamp', "timestamp", 'not_timestamp' FROM s
    WHERE list_contains(header, 'timestamp') AND "timestamp" IS NOT NULL
      AND NOT coalesce(regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim("timestamp"), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
