-- Per keyword: sessions using it, their distinct users and mean duration.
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
k AS (SELECT unnest(search_keywords) AS keyword, user_id, visit_length FROM s)
SELECT keyword, count(*) AS sessions, count(DISTINCT user_id) AS users, avg(visit_length) AS avg_visit_length
FROM k
GROUP BY keyword
