-- Sessions whose rows carry two or more different user ids.
SELECT session_id,
       list_sort(list_distinct(list(user_id))) AS user_ids,
       min(user_id) AS chosen_user_id,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows
FROM user_visit_action
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(DISTINCT user_id) >= 2
