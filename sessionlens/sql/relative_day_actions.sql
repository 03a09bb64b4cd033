-- Actions filed on 2025-05-20, the as-of day itself.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id FROM user_visit_action WHERE date = '2025-05-20'
