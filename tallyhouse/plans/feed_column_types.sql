-- The type of every landed column: the one that most deliveries have, and the deliveries it does not hold.
WITH cells AS (
    SELECT 'product' AS entity, 'product_id' AS column_name, delivery_id, CAST("product_id" AS VARCHAR) AS cell FROM product_feed
    UNION ALL
    SELECT 'product' AS entity, 'product_name' AS column_name, delivery_id, CAST("product_name" AS VARCHAR) AS cell FROM product_feed
    UNION ALL
    SELECT 'product' AS entity, 'category' AS column_name, delivery_id, CAST("category" AS VARCHAR) AS cell FROM product_feed
    UNION ALL
    SELECT 'product' AS entity, 'price' AS column_name, delivery_id, CAST("price" AS VARCHAR) AS cell FROM product_feed
    UNION ALL
    SELECT 'customer' AS entity, 'customer_id' AS column_name, delivery_id, CAST("customer_id" AS VARCHAR) AS cell FROM customer_feed
    UNION ALL
    SELECT 'customer' AS entity, 'name' AS column_name, delivery_id, CAST("name" AS VARCHAR) AS cell FROM customer_feed
    UNION ALL
    SELECT 'customer' AS entity, 'region' AS column_name, delivery_id, CAST("region" AS VARCHAR) AS cell FROM customer_feed
    UNION ALL
    SELECT 'customer' AS entity, 'signup_date' AS column_name, delivery_id, CAST("signup_date" AS VARCHAR) AS cell FROM customer_feed
    UNION ALL
    SELECT 'sale' AS entity, 'transaction_id' AS column_name, delivery_id, CAST("transaction_id" AS VARCHAR) AS cell FROM sale_feed
    UNION ALL
    SELECT 'sale' AS entity, 'product_id' AS column_name, delivery_id, CAST("product_id" AS VARCHAR) AS cell FROM sale_feed
    UNION ALL
    SELECT 'sale' AS entity, 'customer_id' AS column_name, delivery_id, CAST("customer_id" AS VARCHAR) AS cell FROM sale_feed
    UNION ALL
    SELECT 'sale' AS entity, 'amount' AS column_name, delivery_id, CAST("amount" AS VARCHAR) AS cell FROM sale_feed
    UNION ALL
    SELECT 'sale' AS entity, 'timestamp' AS column_name, delivery_id, CAST("timestamp" AS VARCHAR) AS cell FROM sale_feed
),
typed AS (
    SELECT c.entity, column_name, delivery_id, CASE
        WHEN bool_and(regexp_full_match(trim(cell), '-?[0-9]+') AND TRY_CAST(trim(cell) AS BIGINT) IS NOT NULL) THEN 1
        WHEN bool_and(regexp_full_match(trim(cell), '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(trim(cell) AS DOUBLE))) THEN 2
        WHEN bool_and(regexp_full_match(trim(cell), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(cell) AS DATE) IS NOT NULL) THEN 3
        WHEN bool_and(regexp_full_match(trim(cell), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND TRY_CAST(trim(cell) AS TIMESTAMP) IS NOT NULL) THEN 4
        ELSE 5 END AS kind
    FROM cells c JOIN delivery_log l USING (delivery_id)
    WHERE cell IS NOT NULL AND l.entity = c.entity AND list_contains(l.header, column_name)
    GROUP BY ALL
),
chosen AS (
    SELECT entity, column_name, first(kind ORDER BY n DESC, kind) AS kind
    FROM (SELECT entity, column_name, kind, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL
)
SELECT a.entity, a.column_name, (['bigint', 'double', 'date', 'timestamp', 'string'])[coalesce(c.kind, 5)] AS data_type,
       coalesce(list(delivery_id ORDER BY delivery_id) FILTER (t.kind <> c.kind AND c.kind <> 5 AND NOT (c.kind = 2 AND t.kind = 1)), []) AS misfits
FROM (SELECT DISTINCT entity, column_name FROM cells) a
LEFT JOIN chosen c USING (entity, column_name) LEFT JOIN typed t USING (entity, column_name)
GROUP BY a.entity, a.column_name, c.kind
