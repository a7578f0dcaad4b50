-- Facts whose product or customer is missing from the dimensions.
SELECT * FROM (
    SELECT f.transaction_id, f.product_id, f.customer_id,
           NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id) AS missing_product,
           NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id) AS missing_customer
    FROM fact_sale f
) WHERE missing_product OR missing_customer
