SELECT 'stage_product' AS table_name, k AS key_value, (SELECT count(*) FROM dim_product WHERE product_id = k) AS matches
FROM (SELECT DISTINCT product_id AS k FROM stage_product)
UNION ALL
SELECT 'stage_customer', k, (SELECT count(*) FROM dim_customer WHERE customer_id = k)
FROM (SELECT DISTINCT customer_id AS k FROM stage_customer)
UNION ALL
SELECT 'stage_sale', k, (SELECT count(*) FROM fact_sale WHERE transaction_id = k)
FROM (SELECT DISTINCT transaction_id AS k FROM stage_sale)
