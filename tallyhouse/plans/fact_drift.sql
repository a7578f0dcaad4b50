-- Transactions staged exactly once whose staged values differ from the loaded fact.
WITH once AS (
    SELECT * FROM stage_sale
    WHERE transaction_id IN (SELECT transaction_id FROM stage_sale GROUP BY transaction_id HAVING count(*) = 1)
),
cmp AS (
    SELECT s.transaction_id,
           list_filter([
               CASE WHEN s.product_id IS DISTINCT FROM f.product_id THEN 'product_id' END,
               CASE WHEN s.customer_id IS DISTINCT FROM f.customer_id THEN 'customer_id' END,
               CASE WHEN s.amount IS DISTINCT FROM f.amount THEN 'amount' END,
               CASE WHEN s."timestamp" IS DISTINCT FROM f."timestamp" THEN 'timestamp' END
           ], lambda x: x IS NOT NULL) AS changed,
           f.amount AS fact_amount, s.amount AS staged_amount
    FROM once s JOIN fact_sale f ON s.transaction_id = f.transaction_id
)
SELECT * FROM cmp WHERE len(changed) > 0
