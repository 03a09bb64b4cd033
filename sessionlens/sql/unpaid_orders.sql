-- Orders of a product by a user without a payment at or after the latest of them.
WITH a AS (SELECT *, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action WHERE user_id IS NOT NULL),
o AS (SELECT user_id, t, unnest(list_filter(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) AS product_id FROM a WHERE t IS NOT NULL),
p AS (SELECT user_id, t, unnest(list_filter(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) AS product_id FROM a WHERE t IS NOT NULL),
g AS (SELECT user_id, product_id, count(DISTINCT t) AS order_times, min(t) AS first_order_time, max(t) AS last_order_time FROM o GROUP BY ALL)
SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = g.user_id AND p.product_id = g.product_id AND p.t >= g.last_order_time)
