-- Actions filed from 2025-05-05 to 2025-05-25, compared as text.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id FROM user_visit_action WHERE date >= '2025-05-05' AND date <= '2025-05-25'
