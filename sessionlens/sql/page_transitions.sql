-- Moves from each view of a page to the session's next view.
WITH v AS (
    SELECT session_id, page_id, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t FROM (SELECT DISTINCT * FROM user_visit_action)
),
n AS (
    SELECT session_id, page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY t, page_id) AS to_page
    FROM v WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND t IS NOT NULL
),
f AS (SELECT from_page, count(*) AS from_views FROM n GROUP BY from_page)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions, any_value(from_views) AS from_views,
       count(*)::DOUBLE / any_value(from_views) AS rate
FROM n JOIN f USING (from_page) WHERE to_page IS NOT NULL GROUP BY from_page, to_page
