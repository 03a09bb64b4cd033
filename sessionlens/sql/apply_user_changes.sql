-- The user dimension after the latest non-NULL change of each column.
WITH ch AS (SELECT DISTINCT * FROM user_profile_changes),
latest AS (
    SELECT user_id,
           arg_max(age, (changed_at, change_id)) FILTER (WHERE age IS NOT NULL) AS age,
           arg_max(professional, (changed_at, change_id)) FILTER (WHERE professional IS NOT NULL) AS professional,
           arg_max(city, (changed_at, change_id)) FILTER (WHERE city IS NOT NULL) AS city,
           arg_max(sex, (changed_at, change_id)) FILTER (WHERE sex IS NOT NULL) AS sex
    FROM ch
    GROUP BY user_id
)
SELECT u.user_id, u.username, u.name,
       coalesce(l.age, u.age) AS age, coalesce(l.professional, u.professional) AS professional,
       coalesce(l.city, u.city) AS city, coalesce(l.sex, u.sex) AS sex
FROM user_info u LEFT JOIN latest l ON u.user_id = l.user_id
