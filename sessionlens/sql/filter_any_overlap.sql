-- Sessions that share a keyword with one list and a clicked category, as text, with another.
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
SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.end_time, s.visit_length, s.step_length FROM s
WHERE list_has_any(search_keywords, ['coffee', 'hotel', 'sushi'])
  AND list_has_any(list_transform(click_category_ids, lambda x: x::VARCHAR), ['3', '07', '12'])
