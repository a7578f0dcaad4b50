-- stage_sale without every row whose transaction_id occurs more than once; NULL keys stay.
SELECT transaction_id, product_id, customer_id, amount, "timestamp" FROM stage_sale
WHERE transaction_id IS NULL
   OR transaction_id IN (SELECT transaction_id FROM stage_sale GROUP BY transaction_id HAVING count(*) = 1)
