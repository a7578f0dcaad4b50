-- Repeated key values, and NULL keys as one row, per staging, dimension and fact table.
SELECT 'stage_product' AS table_name, product_id AS key_value, count(*) AS occurrences FROM stage_product GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'dim_product', product_id, count(*) FROM dim_product GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'stage_customer', customer_id, count(*) FROM stage_customer GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'dim_customer', customer_id, count(*) FROM dim_customer GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'stage_sale', transaction_id, count(*) FROM stage_sale GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'fact_sale', transaction_id, count(*) FROM fact_sale GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
