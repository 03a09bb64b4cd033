-- Per (sex, professional) of the joined user row: profile rows and band shares.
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
p AS (SELECT s.*, u.sex, u.professional FROM s JOIN user_info u ON s.user_id = u.user_id)
SELECT sex, professional, count(*) AS session_count,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_1s_3s_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_4s_6s_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_7s_9s_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_10s_30s_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_30s_60s_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_1m_3m_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_3m_10m_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_10m_30m_ratio,
       CASE WHEN ((count(*) FILTER (WHERE visit_length >= 1801))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE visit_length >= 1801))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE visit_length >= 1801))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE visit_length >= 1801))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS visit_length_30m_ratio,
       CASE WHEN ((count(*) FILTER (WHERE step_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE step_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE step_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE step_length BETWEEN 1 AND 3))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS step_length_1_3_ratio,
       CASE WHEN ((count(*) FILTER (WHERE step_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE step_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE step_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE step_length BETWEEN 4 AND 6))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS step_length_4_6_ratio,
       CASE WHEN ((count(*) FILTER (WHERE step_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE step_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE step_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE step_length BETWEEN 7 AND 9))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS step_length_7_9_ratio,
       CASE WHEN ((count(*) FILTER (WHERE step_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE step_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE step_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE step_length BETWEEN 10 AND 30))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS step_length_10_30_ratio,
       CASE WHEN ((count(*) FILTER (WHERE step_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE step_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE step_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE step_length BETWEEN 31 AND 60))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS step_length_30_60_ratio,
       CASE WHEN ((count(*) FILTER (WHERE step_length >= 61))::DOUBLE / nullif(count(*), 0)) * 8 = floor(((count(*) FILTER (WHERE step_length >= 61))::DOUBLE / nullif(count(*), 0)) * 8) THEN round((count(*) FILTER (WHERE step_length >= 61))::DOUBLE / nullif(count(*), 0), 2) ELSE CAST(printf('%.2f', (count(*) FILTER (WHERE step_length >= 61))::DOUBLE / nullif(count(*), 0)) AS DOUBLE) END AS step_length_60_ratio
FROM p
GROUP BY sex, professional
