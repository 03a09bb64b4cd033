-- Faults of the raw log per stored date text.
WITH a AS (SELECT *, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS filed FROM user_visit_action),
d AS (SELECT date, count(*) AS different FROM (SELECT DISTINCT * FROM user_visit_action) GROUP BY date)
SELECT a.date AS log_date, count(*) AS action_rows, count(*) - any_value(different) AS repeated_rows,
       count(*) FILTER (WHERE session_id IS NULL) AS no_session, count(*) FILTER (WHERE user_id IS NULL) AS no_user,
       count(*) FILTER (WHERE t IS NULL) AS no_time, count(*) FILTER (WHERE filed <> CAST(t AS DATE)) AS misdated,
       count(*) FILTER (WHERE click_category_id IS NULL AND click_product_id IS NULL
           AND concat(search_keyword, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids) = '') AS no_payload
FROM a JOIN d ON a.date IS NOT DISTINCT FROM d.date GROUP BY a.date
