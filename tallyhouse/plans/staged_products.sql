-- Product staging after applying every accepted product delivery:
-- per key and column, the value of the last accepted line whose header lists it.
WITH deliveries AS (
    SELECT delivery_id, header FROM delivery_log WHERE entity = 'product'
),
lines AS (
    SELECT f.*, d.header FROM product_feed f JOIN deliveries d USING (delivery_id)
),
bad AS (
    SELECT DISTINCT delivery_id FROM lines
    WHERE product_id IS NULL
       OR (list_contains(header, 'product_name') AND product_name IS NOT NULL
           AND length(product_name) + length(regexp_replace(product_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100)
       OR (list_contains(header, 'category') AND category IS NOT NULL
           AND length(category) + length(regexp_replace(category, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50)
       OR (list_contains(header, 'price') AND price IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(price), '-?[0-9]+([.][0-9]+)?')
                            AND isfinite(TRY_CAST(trim(price) AS DOUBLE)), false))
),
accepted AS (
    SELECT delivery_id, header FROM deliveries
    WHERE delivery_id NOT IN (SELECT delivery_id FROM bad)
      AND len(list_filter(header, lambda h: h NOT IN ('product_id', 'product_name', 'category', 'price'))) = 0
),
upd AS (
    SELECT product_id,
           arg_max({'v': product_name}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'product_name')) AS product_name,
           arg_max({'v': category}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'category')) AS category,
           arg_max({'v': TRY_CAST(trim(price) AS DOUBLE)}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'price')) AS price
    FROM product_feed JOIN accepted USING (delivery_id)
    GROUP BY product_id
)
SELECT s.product_id,
       CASE WHEN u.product_name IS NOT NULL THEN u.product_name.v ELSE s.product_name END AS product_name,
       CASE WHEN u.category IS NOT NULL THEN u.category.v ELSE s.category END AS category,
       CASE WHEN u.price IS NOT NULL THEN u.price.v ELSE s.price END AS price
FROM stage_product s LEFT JOIN upd u ON s.product_id = u.product_id
UNION ALL
SELECT product_id, product_name.v, category.v, price.v
FROM upd WHERE product_id NOT IN (SELECT product_id FROM stage_product)
