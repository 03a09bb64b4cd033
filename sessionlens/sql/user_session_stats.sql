-- Per user: sessions, steps, total duration, first and last action time.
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
)
SELECT user_id, count(*) AS sessions, CAST(sum(step_length) AS BIGINT) AS steps,
       CAST(coalesce(sum(visit_length), 0) AS BIGINT) AS visit_seconds,
       min(start_time) AS first_time, max(end_time) AS last_time
FROM s
WHERE user_id IS NOT NULL
GROUP BY user_id
