"""DuckDB statements stating what the marketing jobs return."""

DISH_PAIRS_SQL = """
WITH dishes AS (
  SELECT DISTINCT p.customer_id, p.order_date, m.product_name AS dish
  FROM purchases p JOIN menu m USING (product_id) WHERE p.order_date IS NOT NULL),
 total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM dishes)),
 one AS (SELECT dish, COUNT(*) AS n FROM dishes GROUP BY dish),
 two AS (SELECT a.dish AS a, b.dish AS b, COUNT(*) AS n
         FROM dishes a JOIN dishes b USING (customer_id, order_date) WHERE a.dish < b.dish GROUP BY ALL)
SELECT two.a AS dish_a, two.b AS dish_b, two.n AS visits, two.n / total.n AS support,
       two.n / x.n AS confidence_a_to_b, two.n / y.n AS confidence_b_to_a,
       two.n::DOUBLE * total.n / (x.n::DOUBLE * y.n) AS lift
FROM two JOIN one x ON x.dish = two.a JOIN one y ON y.dish = two.b, total
"""

CUSTOMER_SEGMENTS_SQL = """
WITH profiles AS (
  SELECT p.customer_id, MAX(p.order_date) AS last_visit, COUNT(DISTINCT p.order_date) AS visits,
         CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS spend
  FROM purchases p JOIN menu m USING (product_id) WHERE p.order_date IS NOT NULL GROUP BY p.customer_id)
SELECT *,
  CAST(1 + 5 * (RANK() OVER (ORDER BY last_visit) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY visits) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM profiles
"""

DISH_RECOMMENDATIONS_SQL = """
WITH tried AS (SELECT DISTINCT p.customer_id AS c, m.product_name AS dish FROM purchases p JOIN menu m USING (product_id)),
 one AS (SELECT dish, COUNT(*) AS n FROM tried GROUP BY dish),
 affinity AS (SELECT a.dish AS a, b.dish AS b, COUNT(*) / ANY_VALUE(one.n) AS share
              FROM tried a JOIN tried b ON a.c = b.c AND a.dish <> b.dish JOIN one ON one.dish = a.dish GROUP BY ALL),
 sizes AS (SELECT c, COUNT(*) AS n FROM tried GROUP BY c),
 scored AS (SELECT t.c, f.b AS dish, SUM(f.share) / ANY_VALUE(sizes.n) AS score
            FROM tried t JOIN affinity f ON f.a = t.dish JOIN sizes ON sizes.c = t.c
            WHERE NOT EXISTS (SELECT 1 FROM tried x WHERE x.c = t.c AND x.dish = f.b) GROUP BY t.c, f.b)
SELECT c AS customer_id, CAST(place AS INTEGER) AS rank, dish AS product_name, score
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY c ORDER BY ROUND(score, 9) DESC, dish) AS place FROM scored)
WHERE place <= 3
"""
