-- Rows without a session, or with a log date that is not a real yyyy-MM-dd day.
WITH a AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM user_visit_action)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, CASE WHEN session_id IS NULL THEN 'no_session' ELSE 'bad_date' END AS reason
FROM a
WHERE session_id IS NULL OR d IS NULL
