-- Per dimension key, what merging purged staging would do.
WITH sp AS (
    SELECT * FROM stage_product
    WHERE product_id IN (SELECT product_id FROM stage_product GROUP BY product_id HAVING count(*) = 1)
),
sc AS (
    SELECT * FROM stage_customer
    WHERE customer_id IN (SELECT customer_id FROM stage_customer GROUP BY customer_id HAVING count(*) = 1)
)
SELECT 'product' AS entity, coalesce(s.product_id, d.product_id) AS key_value,
       CASE WHEN d.product_id IS NULL THEN 'insert'
            WHEN s.product_id IS NULL THEN 'keep'
            WHEN s.product_name IS NOT DISTINCT FROM d.product_name AND s.category IS NOT DISTINCT FROM d.category
                 AND s.price IS NOT DISTINCT FROM d.price THEN 'same'
            ELSE 'update' END AS action
FROM sp s FULL OUTER JOIN dim_product d ON s.product_id = d.product_id
UNION ALL
SELECT 'customer', coalesce(s.customer_id, d.customer_id),
       CASE WHEN d.customer_id IS NULL THEN 'insert'
            WHEN s.customer_id IS NULL THEN 'keep'
            WHEN s.name IS NOT DISTINCT FROM d.name AND s.region IS NOT DISTINCT FROM d.region
                 AND s.signup_date IS NOT DISTINCT FROM d.signup_date THEN 'same'
            ELSE 'update' END
FROM sc s FULL OUTER JOIN dim_customer d ON s.customer_id = d.customer_id
