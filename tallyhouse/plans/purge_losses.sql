-- Staging keys occurring more than once, whether their copies are identical, and whether the target has them.
SELECT 'stage_product' AS table_name, product_id AS key_value, count(*) AS copies,
       count(DISTINCT (product_id, product_name, category, price)) = 1 AS identical,
       product_id IN (SELECT product_id FROM dim_product) AS in_target
FROM stage_product GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_customer', customer_id, count(*),
       count(DISTINCT (customer_id, name, region, signup_date)) = 1,
       customer_id IN (SELECT customer_id FROM dim_customer)
FROM stage_customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_sale', transaction_id, count(*),
       count(DISTINCT (transaction_id, product_id, customer_id, amount, "timestamp")) = 1,
       transaction_id IN (SELECT transaction_id FROM fact_sale)
FROM stage_sale GROUP BY transaction_id HAVING count(*) > 1
