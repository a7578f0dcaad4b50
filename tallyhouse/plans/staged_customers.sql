-- Customer staging after applying every accepted customer delivery:
-- per key and column, the value of the last accepted line whose header lists it.
WITH deliveries AS (
    SELECT delivery_id, header FROM delivery_log WHERE entity = 'customer'
),
lines AS (
    SELECT f.*, d.header FROM customer_feed f JOIN deliveries d USING (delivery_id)
),
bad AS (
    SELECT DISTINCT delivery_id FROM lines
    WHERE customer_id IS NULL
       OR (list_contains(header, 'name') AND name IS NOT NULL
           AND length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100)
       OR (list_contains(header, 'region') AND region IS NOT NULL
           AND length(region) + length(regexp_replace(region, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50)
       OR (list_contains(header, 'signup_date') AND signup_date IS NOT NULL
           AND NOT coalesce(regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND try_strptime(trim(signup_date), '%Y-%m-%d') IS NOT NULL, false))
),
accepted AS (
    SELECT delivery_id, header FROM deliveries
    WHERE delivery_id NOT IN (SELECT delivery_id FROM bad)
      AND len(list_filter(header, lambda h: h NOT IN ('customer_id', 'name', 'region', 'signup_date'))) = 0
),
upd AS (
    SELECT customer_id,
           arg_max({'v': name}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'name')) AS name,
           arg_max({'v': region}, (delivery_id, line_no)) FILTER (WHERE list_contains(header, 'region')) AS region,
           arg_max({'v': CAST(try_strptime(trim(signup_date), '%Y-%m-%d') AS DATE)}, (delivery_id, line_no))
               FILTER (WHERE list_contains(header, 'signup_date')) AS signup_date
    FROM customer_feed JOIN accepted USING (delivery_id)
    GROUP BY customer_id
)
SELECT s.customer_id,
       CASE WHEN u.name IS NOT NULL THEN u.name.v ELSE s.name END AS name,
       CASE WHEN u.region IS NOT NULL THEN u.region.v ELSE s.region END AS region,
       CASE WHEN u.signup_date IS NOT NULL THEN u.signup_date.v ELSE s.signup_date END AS signup_date
FROM stage_customer s LEFT JOIN upd u ON s.customer_id = u.customer_id
UNION ALL
SELECT customer_id, name.v, region.v, signup_date.v
FROM upd WHERE customer_id NOT IN (SELECT customer_id FROM stage_customer)
