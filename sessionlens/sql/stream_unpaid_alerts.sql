-- Orders that are 30 minutes old by the log's latest time and were not paid for within that time.
WITH a AS (SELECT *, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action),
o AS (SELECT DISTINCT user_id, unnest(list_filter(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) AS product_id, t FROM a WHERE user_id IS NOT NULL AND t IS NOT NULL),
p AS (SELECT user_id, unnest(list_filter(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) AS product_id, t FROM a WHERE user_id IS NOT NULL AND t IS NOT NULL)
SELECT user_id, product_id, t AS order_time, t + INTERVAL 1800 SECOND AS alert_time FROM o
WHERE t + INTERVAL 1800 SECOND <= (SELECT max(t) FROM a)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.t BETWEEN o.t AND o.t + INTERVAL 1800 SECOND)
