-- Task 1's session profiles that meet all of its set criteria.
WITH c AS (
    SELECT nullif(json_extract_string(task_param, '$.startDate[0]'), '') AS start_date,
           nullif(json_extract_string(task_param, '$.endDate[0]'), '') AS end_date,
           TRY_CAST(nullif(json_extract_string(task_param, '$.startAge[0]'), '') AS INTEGER) AS start_age,
           TRY_CAST(nullif(json_extract_string(task_param, '$.endAge[0]'), '') AS INTEGER) AS end_age,
           string_split(nullif(json_extract_string(task_param, '$.professionals[0]'), ''), ',') AS professionals,
           string_split(nullif(json_extract_string(task_param, '$.cities[0]'), ''), ',') AS cities,
           nullif(json_extract_string(task_param, '$.sex[0]'), '') AS sex,
           string_split(nullif(json_extract_string(task_param, '$.keyWords[0]'), ''), ',') AS key_words,
           string_split(nullif(json_extract_string(task_param, '$.categoryIds[0]'), ''), ',') AS category_ids
    FROM analysis_task
    WHERE task_id = 1
),
a AS (
    SELECT *, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE session_id IS NOT NULL AND (date >= (SELECT start_date FROM c) AND ((SELECT end_date FROM c) IS NULL OR date <= (SELECT end_date FROM c)))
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
p AS (
    SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.end_time, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
    FROM s JOIN user_info u ON s.user_id = u.user_id
),
sel AS (
    SELECT p.* FROM p, c
    WHERE (c.start_age IS NULL OR c.end_age IS NULL OR coalesce(p.age BETWEEN c.start_age AND c.end_age, FALSE))
      AND (c.professionals IS NULL OR coalesce(list_contains(c.professionals, p.professional), FALSE))
      AND (c.cities IS NULL OR coalesce(list_contains(c.cities, p.city), FALSE))
      AND (c.sex IS NULL OR coalesce(p.sex = c.sex, FALSE))
      AND (c.key_words IS NULL OR len(list_intersect(p.search_keywords, c.key_words)) > 0)
      AND (c.category_ids IS NULL OR len(list_intersect(CAST(p.click_category_ids AS VARCHAR[]), c.category_ids)) > 0)
)
SELECT * FROM sel
