-- stage_customer without every row whose customer_id occurs more than once; NULL keys stay.
SELECT customer_id, name, region, signup_date FROM stage_customer
WHERE customer_id IS NULL
   OR customer_id IN (SELECT customer_id FROM stage_customer GROUP BY customer_id HAVING count(*) = 1)
