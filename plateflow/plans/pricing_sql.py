"""DuckDB statements stating what the pricing, ratings and quality jobs return."""

from plateflow.plans.delivery_sql import DELIVERED, half_up, minutes
from plateflow.plans.kitchen_sql import (
    CLEAN_DELIVERIES_EXACT, DELIVERED_LINES, id_list, pickup, placeholder, quantity,
)

_PRICE = "CASE WHEN product_id = 1 THEN 12 ELSE 10 END"
_PRICED = f"(SELECT *, {_PRICE} AS price FROM ({DELIVERED_LINES}) WHERE product_id IN (SELECT product_id FROM products))"

REVENUE_SQL = f"SELECT CAST(SUM(price) AS BIGINT) AS total_sales FROM {_PRICED}"

REVENUE_WITH_EXTRAS_SQL = f"""
SELECT CAST(SUM(price + (SELECT COUNT(*) FROM UNNEST({id_list('l.extras')}) AS u(id)
                         WHERE u.id IN (SELECT ingredient_id FROM ingredients))) AS BIGINT) AS total_sales
FROM {_PRICED} l
"""

NET_MARGIN_SQL = f"""
WITH r AS (SELECT CAST(SUM(price) AS BIGINT) AS total_revenue FROM {_PRICED}),
k AS (SELECT ROUND(SUM(distance_exact) * 0.30, 2) AS cost FROM {DELIVERED})
SELECT r.total_revenue, CAST(k.cost AS DOUBLE) AS courier_cost,
       CAST(r.total_revenue - k.cost AS DOUBLE) AS left_over
FROM r, k
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(order_time AS DATE) AS order_day, COUNT(*) AS units, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(price) AS BIGINT) AS revenue
FROM {_PRICED} GROUP BY 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT l.customer_id, COUNT(DISTINCT l.order_id) AS orders, COUNT(*) AS units,
       COUNT(*) FILTER (WHERE d.order_id IS NOT NULL) AS delivered_units,
       CAST(COALESCE(SUM(CASE WHEN d.order_id IS NOT NULL AND p.product_id IS NOT NULL
                              THEN (CASE WHEN l.product_id = 1 THEN 12 ELSE 10 END) END), 0) AS BIGINT) AS revenue,
       MIN(l.order_time) AS first_order_time, MAX(l.order_time) AS last_order_time
FROM order_lines l
LEFT JOIN {DELIVERED} d ON d.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY l.customer_id
"""

VALID_RATINGS = """
(SELECT * FROM ratings WHERE order_id IS NOT NULL AND courier_id IS NOT NULL AND customer_id IS NOT NULL
   AND (rating IS NULL OR rating BETWEEN 1 AND 5) AND (comments IS NULL OR length(comments) <= 255))
"""

LOAD_RATINGS_SQL = f"SELECT rating_id, order_id, courier_id, customer_id, rating, comments FROM {VALID_RATINGS}"

COURIER_RATING_SUMMARY_SQL = f"""
SELECT courier_id, COUNT(rating) AS ratings, AVG(rating) AS avg_rating, COUNT(DISTINCT order_id) AS rated_orders
FROM {VALID_RATINGS} GROUP BY courier_id
"""

DELIVERY_REPORT_SQL = f"""
WITH o AS (SELECT order_id, MIN(order_time) AS order_time, COUNT(product_id) AS units
           FROM order_lines GROUP BY order_id)
SELECT r.rating_id, r.customer_id, r.order_id, r.courier_id, r.rating, o.order_time, d.pickup_time,
       CAST({minutes('o.order_time', 'd.pickup_time')} AS BIGINT) AS pickup_minutes,
       CAST(d.duration_exact AS DOUBLE) AS duration,
       {half_up('d.distance_exact * 60', 'd.duration_exact')} AS avg_speed, o.units
FROM {VALID_RATINGS} r JOIN o ON o.order_id = r.order_id
JOIN ({CLEAN_DELIVERIES_EXACT}) d ON d.order_id = r.order_id
"""

EXTEND_CATALOGUE_SQL = """
WITH new AS (
  SELECT (SELECT COALESCE(MAX(product_id), 0) + 1 FROM products) AS product_id, 'Supreme' AS product_name,
         (SELECT string_agg(CAST(ingredient_id AS VARCHAR), ', ' ORDER BY ingredient_id) FROM ingredients) AS toppings
  WHERE NOT EXISTS (SELECT 1 FROM products WHERE product_name = 'Supreme'))
SELECT p.product_id, p.product_name, r.toppings FROM products p LEFT JOIN recipes r ON r.product_id = p.product_id
UNION ALL
SELECT product_id, product_name, toppings FROM new
"""

COURIER_SCORECARD_SQL = f"""
WITH d AS ({CLEAN_DELIVERIES_EXACT}),
s AS (
  SELECT courier_id, COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered_orders,
         COUNT(distance_exact) * 100 // COUNT(*) AS success_percentage,
         COUNT(*) FILTER (WHERE cancellation IS NULL) * 100 // COUNT(*) AS completion_percentage,
         ROUND(AVG(CASE WHEN cancellation IS NULL AND distance_exact IS NOT NULL AND duration_exact > 0
                        THEN CAST(distance_exact * 60 AS DECIMAL(38,17)) / duration_exact END), 2) AS avg_speed
  FROM d GROUP BY courier_id),
r AS (SELECT courier_id, AVG(rating) AS avg_rating FROM {VALID_RATINGS} GROUP BY courier_id)
SELECT c.courier_id, c.registration_date, CAST(COALESCE(s.delivered_orders, 0) AS BIGINT) AS delivered_orders,
       CAST(s.success_percentage AS BIGINT) AS success_percentage,
       CAST(s.completion_percentage AS BIGINT) AS completion_percentage,
       CAST(s.avg_speed AS DOUBLE) AS avg_speed, r.avg_rating
FROM couriers c LEFT JOIN s ON s.courier_id = c.courier_id LEFT JOIN r ON r.courier_id = c.courier_id
"""


def _bad_token(col: str) -> str:
    tokens = f"list_transform(string_split({col}, ','), lambda t: trim(t, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))))"
    return (f"(NOT {placeholder(col)} AND len(list_filter({tokens}, "
            f"lambda t: NOT regexp_full_match(t, '[0-9]{{1,18}}'))) > 0)")


ORDER_DATA_QUALITY_SQL = f"""
SELECT 'order_lines' AS table_name, 'null_customer' AS check_name,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS failing_rows FROM order_lines
UNION ALL SELECT 'order_lines', 'unknown_product',
       COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)) FROM order_lines
UNION ALL SELECT 'order_lines', 'bad_token',
       COUNT(*) FILTER (WHERE {_bad_token('exclusions')} OR {_bad_token('extras')}) FROM order_lines
UNION ALL SELECT 'order_lines', 'unknown_ingredient',
       COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM UNNEST(list_concat({id_list('exclusions')}, {id_list('extras')})) AS u(id)
         WHERE u.id NOT IN (SELECT ingredient_id FROM ingredients))) FROM order_lines
UNION ALL SELECT 'deliveries', 'null_courier', COUNT(*) FILTER (WHERE courier_id IS NULL) FROM deliveries
UNION ALL SELECT 'deliveries', 'unknown_courier',
       COUNT(*) FILTER (WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM couriers)) FROM deliveries
UNION ALL SELECT 'deliveries', 'bad_pickup_time',
       COUNT(*) FILTER (WHERE NOT {placeholder('pickup_time')} AND {pickup('pickup_time')} IS NULL) FROM deliveries
UNION ALL SELECT 'deliveries', 'bad_distance',
       COUNT(*) FILTER (WHERE NOT {placeholder('distance')} AND {quantity('distance', 'km')} IS NULL) FROM deliveries
UNION ALL SELECT 'deliveries', 'bad_duration',
       COUNT(*) FILTER (WHERE NOT {placeholder('duration')} AND {quantity('duration', 'minutes|minute|mins')} IS NULL)
       FROM deliveries
UNION ALL SELECT 'deliveries', 'zero_duration',
       COUNT(*) FILTER (WHERE {quantity('duration', 'minutes|minute|mins')} = 0) FROM deliveries
UNION ALL SELECT 'deliveries', 'orphan_order',
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_lines)) FROM deliveries
UNION ALL SELECT 'ratings', 'invalid',
       (SELECT COUNT(*) FROM ratings) - (SELECT COUNT(*) FROM {VALID_RATINGS})
UNION ALL SELECT 'ratings', 'repeat_order',
       COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM ratings WHERE order_id IS NOT NULL
                                            GROUP BY order_id HAVING COUNT(*) > 1)) FROM ratings
"""

COURIER_RATING_TREND_SQL = f"""
WITH d AS (SELECT order_id, pickup_time FROM ({CLEAN_DELIVERIES_EXACT}))
SELECT r.courier_id, CAST((CAST(d.pickup_time AS DATE) - DATE '2020-01-01') // 7 + 1 AS INTEGER) AS week,
       COUNT(r.rating) AS ratings, AVG(r.rating) AS avg_rating
FROM {VALID_RATINGS} r LEFT JOIN d ON d.order_id = r.order_id
GROUP BY r.courier_id, week
"""

PRODUCT_ATTACH_RATE_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, product_id, extras FROM ({DELIVERED_LINES})),
e AS (SELECT rid, UNNEST({id_list('extras')}) AS id FROM d),
k AS (SELECT e.rid, COUNT(*) AS known FROM e JOIN ingredients i ON i.ingredient_id = e.id GROUP BY e.rid),
x AS (SELECT d.product_id, COALESCE(k.known, 0) AS known FROM d LEFT JOIN k ON k.rid = d.rid),
s AS (SELECT product_id, COUNT(*) AS units, COUNT(*) FILTER (WHERE known > 0) AS units_with_extras,
             CAST(SUM(known) AS BIGINT) AS extras FROM x GROUP BY product_id)
SELECT p.product_id, p.product_name, s.units, s.units_with_extras,
       {half_up('s.units_with_extras * 100', 's.units')} AS attach_percentage,
       {half_up('s.extras', 's.units')} AS extras_per_unit
FROM s JOIN products p ON p.product_id = s.product_id
"""

RECONCILED_RATINGS_SQL = f"""
SELECT r.order_id, r.rating_id, d.courier_id, r.rating, d.courier_id IS DISTINCT FROM r.courier_id AS corrected
FROM {VALID_RATINGS} r JOIN {DELIVERED} d ON d.order_id = r.order_id WHERE r.rating IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY r.order_id ORDER BY r.rating_id DESC) = 1
"""
