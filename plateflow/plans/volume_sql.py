"""DuckDB statements stating what the order-volume jobs return."""

from plateflow.plans.delivery_sql import half_up
from plateflow.plans.kitchen_sql import CLEAN_DELIVERIES_EXACT, DELIVERED_LINES, clean_text

UNITS_ORDERED_SQL = "SELECT COUNT(*) AS units FROM order_lines"

ORDERS_PLACED_SQL = "SELECT COUNT(DISTINCT order_id) AS total_orders FROM order_lines"

DELIVERIES_PER_COURIER_SQL = f"""
SELECT courier_id, COUNT(*) AS orders FROM ({CLEAN_DELIVERIES_EXACT})
WHERE cancellation IS NULL GROUP BY courier_id
"""

DELIVERED_PER_PRODUCT_SQL = f"""
SELECT p.product_id, p.product_name, COUNT(*) AS units
FROM ({DELIVERED_LINES}) l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name
"""

CUSTOMER_PRODUCT_MIX_SQL = "SELECT customer_id, " + ", ".join(
    f"COUNT(*) FILTER (WHERE product_id = {n}) AS units_{n}" for n in range(1, 9)
) + " FROM order_lines GROUP BY customer_id"

LARGEST_DELIVERY_SQL = f"""
SELECT order_id, COUNT(product_id) AS units FROM ({DELIVERED_LINES})
GROUP BY order_id ORDER BY units DESC, order_id LIMIT 1
"""

CUSTOMISATION_SPLIT_SQL = f"""
SELECT customer_id,
       COUNT(*) FILTER (WHERE x IS NULL AND e IS NULL) AS unchanged,
       COUNT(*) FILTER (WHERE x IS NOT NULL OR e IS NOT NULL) AS changed
FROM (SELECT customer_id, {clean_text('exclusions')} AS x, {clean_text('extras')} AS e
      FROM ({DELIVERED_LINES}))
GROUP BY customer_id
"""

FULLY_CUSTOMISED_SQL = f"""
SELECT CAST(SUM(CASE WHEN x IS NOT NULL AND e IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS units
FROM (SELECT {clean_text('exclusions')} AS x, {clean_text('extras')} AS e FROM ({DELIVERED_LINES}))
"""

VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(product_id) AS units
FROM order_lines GROUP BY 1
"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS day_of_week, COUNT(DISTINCT order_id) AS orders
FROM order_lines GROUP BY 1 ORDER BY 1
"""

WEEKLY_VOLUME_SQL = """
SELECT CAST((CAST(order_time AS DATE) - DATE '2020-01-01') // 7 + 1 AS INTEGER) AS week,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS units
FROM order_lines GROUP BY 1
"""

_REPEATS = "COUNT(*) FILTER (WHERE soon >= 2)"

REPEAT_ORDER_RATE_SQL = f"""
WITH o AS (
  SELECT customer_id, order_id, MIN(order_time) AS t FROM order_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, order_id),
f AS (SELECT customer_id, MIN(t) AS first_time FROM o GROUP BY customer_id),
c AS (
  SELECT f.customer_id, f.first_time, COUNT(*) FILTER (WHERE o.t <= f.first_time + INTERVAL 30 DAY) AS soon
  FROM f JOIN o ON o.customer_id = f.customer_id GROUP BY f.customer_id, f.first_time)
SELECT CAST(date_trunc('month', first_time) AS DATE) AS first_order_month, COUNT(*) AS customers,
       {_REPEATS} AS repeat_customers, {half_up(_REPEATS + ' * 100', 'COUNT(*)')} AS repeat_percentage
FROM c GROUP BY 1
"""
