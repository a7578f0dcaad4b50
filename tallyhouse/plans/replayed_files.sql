-- Deliveries repeating an earlier file (same entity and file_name), and whether every line matches the first.
WITH firsts AS (SELECT entity, file_name, min(delivery_id) AS first_delivery_id FROM delivery_log GROUP BY entity, file_name),
rep AS (
    SELECT l.delivery_id, l.entity, l.file_name, f.first_delivery_id
    FROM delivery_log l JOIN firsts f ON l.entity = f.entity AND l.file_name = f.file_name
    WHERE l.delivery_id > f.first_delivery_id
),
pa AS (SELECT r.delivery_id AS rid, x.line_no, x.product_id AS k, x.product_name AS a, x.category AS b, x.price AS c, NULL AS e
       FROM rep r JOIN product_feed x ON x.delivery_id = r.delivery_id WHERE r.entity = 'product'),
pb AS (SELECT r.delivery_id AS rid, x.line_no, x.product_id AS k, x.product_name AS a, x.category AS b, x.price AS c, NULL AS e
       FROM rep r JOIN product_feed x ON x.delivery_id = r.first_delivery_id WHERE r.entity = 'product'),
ca AS (SELECT r.delivery_id AS rid, x.line_no, x.customer_id AS k, x.name AS a, x.region AS b, x.signup_date AS c, NULL AS e
       FROM rep r JOIN customer_feed x ON x.delivery_id = r.delivery_id WHERE r.entity = 'customer'),
cb AS (SELECT r.delivery_id AS rid, x.line_no, x.customer_id AS k, x.name AS a, x.region AS b, x.signup_date AS c, NULL AS e
       FROM rep r JOIN customer_feed x ON x.delivery_id = r.first_delivery_id WHERE r.entity = 'customer'),
sa AS (SELECT r.delivery_id AS rid, x.line_no, x.transaction_id AS k, CAST(x.product_id AS VARCHAR) AS a, CAST(x.customer_id AS VARCHAR) AS b, x.amount AS c, x."timestamp" AS e
       FROM rep r JOIN sale_feed x ON x.delivery_id = r.delivery_id WHERE r.entity = 'sale'),
sb AS (SELECT r.delivery_id AS rid, x.line_no, x.transaction_id AS k, CAST(x.product_id AS VARCHAR) AS a, CAST(x.customer_id AS VARCHAR) AS b, x.amount AS c, x."timestamp" AS e
       FROM rep r JOIN sale_feed x ON x.delivery_id = r.first_delivery_id WHERE r.entity = 'sale'),
a AS (SELECT * FROM pa UNION ALL SELECT * FROM ca UNION ALL SELECT * FROM sa),
b AS (SELECT * FROM pb UNION ALL SELECT * FROM cb UNION ALL SELECT * FROM sb),
diff AS (
    SELECT DISTINCT coalesce(a.rid, b.rid) AS rid
    FROM a FULL OUTER JOIN b ON a.rid = b.rid AND a.line_no = b.line_no
    WHERE a.rid IS NULL OR b.rid IS NULL
       OR a.k IS DISTINCT FROM b.k OR a.a IS DISTINCT FROM b.a OR a.b IS DISTINCT FROM b.b
       OR a.c IS DISTINCT FROM b.c OR a.e IS DISTINCT FROM b.e
)
SELECT delivery_id, entity, file_name, first_delivery_id, delivery_id NOT IN (SELECT rid FROM diff) AS same_lines
FROM rep
