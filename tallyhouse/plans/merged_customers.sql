-- dim_customer after a Type 1 merge of purged customer staging on 2026-01-05.
WITH src AS (
    SELECT customer_id, name, region, signup_date FROM stage_customer
    WHERE customer_id IN (SELECT customer_id FROM stage_customer GROUP BY customer_id HAVING count(*) = 1)
)
SELECT customer_id, name, region, signup_date, valid_from, valid_to FROM dim_customer
WHERE customer_id NOT IN (SELECT customer_id FROM src)
UNION ALL
SELECT s.customer_id, s.name, s.region, s.signup_date,
       CASE WHEN d.customer_id IS NULL THEN DATE '2026-01-05' ELSE d.valid_from END AS valid_from,
       CASE WHEN d.customer_id IS NULL THEN NULL ELSE d.valid_to END AS valid_to
FROM src s LEFT JOIN dim_customer d ON s.customer_id = d.customer_id
