-- Session profiles exported as packed key=value records.
WITH a AS (
    SELECT *, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE session_id IS NOT NULL AND (TRUE)
),
s AS (
    SELECT session_id,
           min(user_id) AS user_id,
           coalesce(list_sort(list_distinct(list(nullif(search_keyword, '')))), []::VARCHAR[]) AS search_keywords,
           coalesce(list_sort(list_distinct(list(click_category_id))), []::BIGINT[]) AS click_category_ids,
           min(t) AS start_time,
           max(t) AS end_time,
           CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS visit_length,
           count(*) AS step_length
    FROM a
    GROUP BY session_id
),
p AS (SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.end_time, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex FROM s JOIN user_info u ON s.user_id = u.user_id)
SELECT session_id,
       concat_ws('|',
           'sessionid=' || session_id,
           CASE WHEN len(search_keywords) > 0 THEN 'searchKeyWords=' || array_to_string(search_keywords, ',') END,
           CASE WHEN len(click_category_ids) > 0 THEN 'clickCategoryIds=' || array_to_string(click_category_ids, ',') END,
           'visitLength=' || CAST(visit_length AS VARCHAR),
           'stepLength=' || CAST(step_length AS VARCHAR),
           'age=' || CAST(age AS VARCHAR),
           'professional=' || professional,
           'city=' || city,
           'sex=' || sex) AS record
FROM p
