"""DuckDB statements stating the final state of the streaming jobs."""

HOURLY_UNITS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, order_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS units
FROM order_lines GROUP BY 1, 2
"""

UNCLAIMED_ORDERS_SQL = """
SELECT order_id, MAX(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(product_id) AS units
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM deliveries)
GROUP BY order_id HAVING MIN(order_time) <= (SELECT MAX(order_time) FROM order_lines) - INTERVAL 2 HOUR
"""

DAILY_DISH_SALES_SQL = """
SELECT p.order_date, m.product_name, COUNT(*) AS units, CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS sales
FROM purchases p JOIN menu m ON m.product_id = p.product_id WHERE p.order_date IS NOT NULL GROUP BY 1, 2
"""
