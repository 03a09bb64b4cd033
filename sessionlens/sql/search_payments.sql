-- Each payment joined to the user's latest search at or before it.
WITH a AS (SELECT *, try_strptime(regexp_replace(action_time, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') AS t FROM (SELECT DISTINCT * FROM user_visit_action) WHERE user_id IS NOT NULL),
s AS (SELECT user_id, t, search_keyword AS keyword FROM a WHERE t IS NOT NULL AND search_keyword <> ''),
p AS (SELECT user_id, t FROM a WHERE t IS NOT NULL AND len(list_filter(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)) > 0),
c AS (SELECT p.user_id, m.keyword FROM p ASOF LEFT JOIN (SELECT user_id, t, min(keyword) AS keyword FROM s GROUP BY ALL) m ON p.user_id = m.user_id AND p.t >= m.t),
n AS (SELECT keyword, count(*) AS searches FROM s GROUP BY keyword),
k AS (SELECT keyword, count(*) AS payments, count(DISTINCT user_id) AS payers FROM c GROUP BY keyword)
SELECT coalesce(n.keyword, k.keyword) AS keyword, coalesce(searches, 0) AS searches, coalesce(payments, 0) AS payments, coalesce(payers, 0) AS payers,
       CASE WHEN searches > 0 THEN coalesce(payments, 0)::DOUBLE / searches END AS rate
FROM n FULL JOIN k ON n.keyword = k.keyword
