-- Users active again so many days after the day they were first seen.
WITH a AS (SELECT DISTINCT user_id, CAST(try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM user_visit_action WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM a WHERE day IS NOT NULL GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, cohort_users, count(*) AS active_users, count(*)::DOUBLE / cohort_users AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort_day) WHERE day IS NOT NULL GROUP BY cohort_day, day, cohort_users
