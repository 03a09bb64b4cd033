-- User ids with several rows, and how many distinct rows they hold.
WITH d AS (
    SELECT user_id, username, name, age, professional, city, sex, count(*) AS n
    FROM user_info
    GROUP BY ALL
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM d
GROUP BY user_id
HAVING sum(n) >= 2
