-- Per category: sessions that clicked, ordered and paid for it, and step rates.
WITH src AS (SELECT * FROM user_visit_action),
m AS (
    SELECT session_id, click_category_id AS id, 'click' AS kind FROM src WHERE click_category_id IS NOT NULL
    UNION ALL
    SELECT session_id, unnest(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT))) AS id, 'order' AS kind FROM src
    UNION ALL
    SELECT session_id, unnest(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT))) AS id, 'pay' AS kind FROM src
),
c AS (
    SELECT id AS category_id,
           count(DISTINCT session_id) FILTER (WHERE kind = 'click') AS click_sessions,
           count(DISTINCT session_id) FILTER (WHERE kind = 'order') AS order_sessions,
           count(DISTINCT session_id) FILTER (WHERE kind = 'pay') AS pay_sessions
    FROM m WHERE id IS NOT NULL
    GROUP BY id
)
SELECT *, order_sessions::DOUBLE / nullif(click_sessions, 0) AS order_rate,
       pay_sessions::DOUBLE / nullif(order_sessions, 0) AS pay_rate
FROM c
