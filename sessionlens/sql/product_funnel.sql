-- Per product: click, order and payment mentions, and its catalog entry.
WITH src AS (SELECT * FROM user_visit_action),
m AS (
    SELECT  click_product_id AS id, 'click' AS kind FROM src WHERE click_product_id IS NOT NULL
    UNION ALL
    SELECT  unnest(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT))) AS id, 'order' AS kind FROM src
    UNION ALL
    SELECT  unnest(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT))) AS id, 'pay' AS kind FROM src
),
c AS (
    SELECT id AS product_id,
           count(*) FILTER (WHERE kind = 'click') AS clicks,
           count(*) FILTER (WHERE kind = 'order') AS orders,
           count(*) FILTER (WHERE kind = 'pay') AS payments
    FROM m WHERE id IS NOT NULL
    GROUP BY id
),
cat AS (SELECT product_id, min(product_name) AS product_name FROM product_info GROUP BY product_id)
SELECT c.product_id, clicks, orders, payments, cat.product_id IS NOT NULL AS in_catalog, cat.product_name
FROM c LEFT JOIN cat ON c.product_id = cat.product_id
