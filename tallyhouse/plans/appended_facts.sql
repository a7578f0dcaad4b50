-- fact_sale after appending purged staged sales whose transaction_id is new.
WITH src AS (
    SELECT transaction_id, product_id, customer_id, amount, "timestamp" FROM stage_sale
    WHERE transaction_id IN (SELECT transaction_id FROM stage_sale GROUP BY transaction_id HAVING count(*) = 1)
)
SELECT transaction_id, product_id, customer_id, amount, "timestamp" FROM fact_sale
UNION ALL
SELECT * FROM src WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_sale)
