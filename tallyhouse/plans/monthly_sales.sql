SELECT CAST(date_trunc('month', f."timestamp") AS DATE) AS month, p.category, c.region,
       count(*) AS sales, count(DISTINCT f.customer_id) AS customers, round(sum(f.amount), 4) AS amount
FROM fact_sale f
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
GROUP BY ALL
