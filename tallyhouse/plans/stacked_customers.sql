-- dim_customer and stage_customer stacked by column name.
SELECT customer_id, name, region, signup_date, valid_from, valid_to FROM dim_customer
UNION ALL
SELECT customer_id, name, region, signup_date, CAST(NULL AS DATE), CAST(NULL AS DATE) FROM stage_customer
