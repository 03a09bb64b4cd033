-- Pairs of products in one order, with their lift over chance.
WITH r AS (SELECT DISTINCT * FROM user_visit_action),
o AS (SELECT row_number() OVER () AS k, list_distinct(list_filter(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) AS ids FROM r),
i AS (SELECT k, unnest(ids) AS id FROM o),
s AS (SELECT id, count(*) AS c FROM i GROUP BY id),
p AS (SELECT a.id AS product_a, b.id AS product_b, count(*) AS orders_together FROM i a JOIN i b ON a.k = b.k AND a.id < b.id GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.c AS orders_a, y.c AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT k) FROM i) / (x.c::DOUBLE * y.c) AS lift
FROM p JOIN s x ON x.id = product_a JOIN s y ON y.id = product_b
