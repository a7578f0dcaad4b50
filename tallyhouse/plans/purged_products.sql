-- stage_product without every row whose product_id occurs more than once; NULL keys stay.
SELECT product_id, product_name, category, price FROM stage_product
WHERE product_id IS NULL
   OR product_id IN (SELECT product_id FROM stage_product GROUP BY product_id HAVING count(*) = 1)
