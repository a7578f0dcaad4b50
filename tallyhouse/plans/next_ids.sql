-- Where each id sequence continues: the largest landed key plus one, else 1.
SELECT 'product' AS entity, coalesce(max(product_id) + 1, 1) AS next_id FROM product_feed
UNION ALL
SELECT 'customer', coalesce(max(customer_id) + 1, 1) FROM customer_feed
UNION ALL
SELECT 'sale', coalesce(max(transaction_id) + 1, 1) FROM sale_feed
