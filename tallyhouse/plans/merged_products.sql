-- dim_product after a Type 1 merge of purged product staging.
WITH src AS (
    SELECT product_id, product_name, category, price FROM stage_product
    WHERE product_id IN (SELECT product_id FROM stage_product GROUP BY product_id HAVING count(*) = 1)
)
SELECT product_id, product_name, category, price FROM dim_product
WHERE product_id NOT IN (SELECT product_id FROM src)
UNION ALL
SELECT product_id, product_name, category, price FROM src
