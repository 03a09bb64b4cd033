-- The action log with typed dates and times; empty text becomes NULL.
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, user_id, nullif(session_id, '') AS session_id, page_id,
       try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS action_time,
       nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
       nullif(order_category_ids, '') AS order_category_ids, nullif(order_product_ids, '') AS order_product_ids,
       nullif(pay_category_ids, '') AS pay_category_ids, nullif(pay_product_ids, '') AS pay_product_ids, city_id
FROM user_visit_action
