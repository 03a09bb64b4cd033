-- Each action against its session's earliest action time.
WITH n AS (
    SELECT session_id, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS action_time FROM user_visit_action WHERE session_id IS NOT NULL
),
st AS (SELECT session_id, min(action_time) AS session_start FROM n GROUP BY session_id)
SELECT n.session_id, n.action_time, st.session_start,
       coalesce(n.action_time < st.session_start, FALSE) AS is_before,
       coalesce(n.action_time > st.session_start, FALSE) AS is_after,
       coalesce(CAST(epoch(n.action_time) - epoch(st.session_start) AS BIGINT), 0) AS seconds_from_start
FROM n JOIN st ON n.session_id = st.session_id
