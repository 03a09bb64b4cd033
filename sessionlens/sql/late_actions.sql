-- Actions filed under a date other than the day of their action time.
WITH a AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, CAST(try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS DATE) AS td
    FROM user_visit_action
)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, CAST(d - td AS INTEGER) AS lag_days
FROM a
WHERE d IS NOT NULL AND td IS NOT NULL AND d <> td
