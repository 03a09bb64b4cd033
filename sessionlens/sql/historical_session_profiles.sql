-- Sessions with each attribute of their user as of the session's start.
WITH ses AS (
    -- One row per session: smallest user id, distinct keywords and clicked
    -- categories (sorted), first and last parsed action time, duration, steps.
    WITH a AS (
        SELECT *,
               try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t
        FROM user_visit_action
        WHERE session_id IS NOT NULL
    )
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
k AS (SELECT DISTINCT session_id, user_id, start_time FROM ses),
h AS (
    SELECT session_id,
           arg_max(c.age, (changed_at, change_id)) FILTER (WHERE c.age IS NOT NULL) AS age,
           arg_max(c.professional, (changed_at, change_id)) FILTER (WHERE c.professional IS NOT NULL) AS professional,
           arg_max(c.city, (changed_at, change_id)) FILTER (WHERE c.city IS NOT NULL) AS city,
           arg_max(c.sex, (changed_at, change_id)) FILTER (WHERE c.sex IS NOT NULL) AS sex
    FROM k JOIN user_profile_changes c ON c.user_id = k.user_id AND c.changed_at <= k.start_time GROUP BY session_id
)
SELECT ses.*, coalesce(h.age, u.age) AS age, coalesce(h.professional, u.professional) AS professional, coalesce(h.city, u.city) AS city, coalesce(h.sex, u.sex) AS sex
FROM ses JOIN user_info u ON u.user_id = ses.user_id LEFT JOIN h ON h.session_id = ses.session_id
