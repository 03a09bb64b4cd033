-- Accounts that shared sessions tie together, over any number of links.
WITH RECURSIVE s AS (SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE session_id IS NOT NULL AND user_id IS NOT NULL),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM s a JOIN s b ON a.session_id = b.session_id AND a.user_id <> b.user_id),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS user_id, min(b) AS group_id, count(DISTINCT b) AS group_size FROM r GROUP BY a
