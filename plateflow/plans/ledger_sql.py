"""DuckDB statement stating what the order ledger holds."""

from plateflow.plans.kitchen_sql import CLEAN_DELIVERIES_EXACT, id_list

ORDER_LEDGER_SQL = f"""
WITH lines AS (
  SELECT l.*, CASE WHEN l.product_id = 1 THEN 12 ELSE 10 END AS price, p.product_id IS NOT NULL AS known
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id),
 orders AS (
  SELECT order_id, MAX(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(product_id) AS units,
         CAST(SUM(CASE WHEN known THEN price ELSE 0 END) AS BIGINT) AS items_amount,
         CAST(SUM(CASE WHEN known THEN (SELECT COUNT(*) FROM UNNEST({id_list('lines.extras')}) AS u(id)
                                        WHERE u.id IN (SELECT ingredient_id FROM ingredients)) ELSE 0 END) AS BIGINT) AS extras_amount
  FROM lines GROUP BY order_id),
 d AS (SELECT *, CASE WHEN cancellation IS NULL THEN distance_exact * 0.3 END AS pay FROM ({CLEAN_DELIVERIES_EXACT}))
SELECT o.order_id, o.customer_id, d.courier_id, o.order_time,
       CASE WHEN d.order_id IS NULL THEN 'open' WHEN d.cancellation IS NOT NULL THEN 'cancelled' ELSE 'delivered' END AS status,
       o.units, o.items_amount, o.extras_amount, CAST(d.pay AS DOUBLE) AS courier_pay,
       CAST(o.items_amount + o.extras_amount - d.pay AS DOUBLE) AS margin
FROM orders o LEFT JOIN d ON d.order_id = o.order_id
"""
