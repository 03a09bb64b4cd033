-- Per clock hour of action time: actions, sessions, users and action kinds.
WITH a AS (SELECT *, date_trunc('hour', try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S')) AS hour_start FROM user_visit_action)
SELECT hour_start, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE nullif(search_keyword, '') IS NOT NULL) AS searches,
       count(*) FILTER (WHERE click_category_id IS NOT NULL OR click_product_id IS NOT NULL) AS clicks,
       count(*) FILTER (WHERE nullif(order_category_ids, '') IS NOT NULL OR nullif(order_product_ids, '') IS NOT NULL) AS orders,
       count(*) FILTER (WHERE nullif(pay_category_ids, '') IS NOT NULL OR nullif(pay_product_ids, '') IS NOT NULL) AS payments
FROM a
WHERE hour_start IS NOT NULL
GROUP BY hour_start
