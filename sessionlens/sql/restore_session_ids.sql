-- Rows without a session take the nearest session within 1800 seconds; the rest are cut into new ones at longer pauses.
WITH a AS (SELECT *, row_number() OVER () AS i, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action),
lost AS (SELECT * FROM a WHERE session_id IS NULL AND user_id IS NOT NULL AND t IS NOT NULL),
near AS (
    SELECT l.i, k.session_id AS near_id, row_number() OVER (PARTITION BY l.i ORDER BY abs(epoch(k.t) - epoch(l.t)), k.t, k.session_id) AS place
    FROM lost l JOIN a k ON k.user_id = l.user_id AND k.session_id IS NOT NULL AND abs(epoch(k.t) - epoch(l.t)) <= 1800
),
rest AS (SELECT *, coalesce(epoch(t) - epoch(lag(t) OVER (PARTITION BY user_id ORDER BY t)) > 1800, TRUE) AS begins FROM lost WHERE i NOT IN (SELECT i FROM near)),
fresh AS (SELECT *, max(CASE WHEN begins THEN t END) OVER (PARTITION BY user_id ORDER BY t) AS start FROM rest)
SELECT date, a.user_id, near_id AS session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, FALSE AS is_new FROM lost a JOIN near USING (i) WHERE place = 1
UNION ALL
SELECT date, a.user_id, user_id || '-' || strftime(start, '%Y%m%d%H%M%S') AS session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, TRUE FROM fresh a
