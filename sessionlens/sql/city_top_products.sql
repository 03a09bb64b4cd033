-- The ten most clicked products of each city; the smallest catalog name of a product.
WITH c AS (SELECT city_id, click_product_id AS product_id, count(*) AS clicks FROM user_visit_action WHERE city_id IS NOT NULL AND click_product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, product_id) AS rank FROM c),
p AS (SELECT product_id, min(product_name) AS product_name FROM product_info GROUP BY product_id)
SELECT city_id, rank, r.product_id, clicks, p.product_id IS NOT NULL AS in_catalog, product_name FROM r LEFT JOIN p ON p.product_id = r.product_id WHERE rank <= 10
