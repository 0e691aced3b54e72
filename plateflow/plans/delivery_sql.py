"""DuckDB statements stating what the courier and delivery jobs return."""

from plateflow.plans.kitchen_sql import CLEAN_DELIVERIES_EXACT


def minutes(start: str, end: str) -> str:
    """Minute boundaries crossed (DuckDB's date_diff counts boundaries)."""
    return f"date_diff('minute', {start}, {end})"


def half_up(num: str, den: str) -> str:
    """Exact half-up rounding to 2 places of a non-negative decimal ratio."""
    return (f"(CASE WHEN {den} <> 0 THEN CAST(CAST(floor((CAST({num} AS DECIMAL(38,9)) * 200 + {den}) "
            f"/ (CAST({den} AS DECIMAL(38,9)) * 2)) AS BIGINT) AS DOUBLE) / 100 END)")


DELIVERED = f"(SELECT * FROM ({CLEAN_DELIVERIES_EXACT}) WHERE cancellation IS NULL)"

SIGNUP_COHORTS_SQL = """
SELECT CAST((registration_date - DATE '2021-01-01') // 7 + 1 AS INTEGER) AS signup_week,
       COUNT(DISTINCT courier_id) AS couriers
FROM couriers GROUP BY 1
"""

PICKUP_DELAY_SQL = f"""
SELECT d.courier_id,
       CAST(SUM({minutes('l.order_time', 'd.pickup_time')}) // NULLIF(COUNT({minutes('l.order_time', 'd.pickup_time')}), 0)
            AS BIGINT) AS avg_time
FROM order_lines l JOIN {DELIVERED} d ON d.order_id = l.order_id
GROUP BY d.courier_id
"""

PICKUP_DELAY_PER_ORDER_SQL = f"""
WITH o AS (SELECT order_id, MIN(order_time) AS order_time FROM order_lines GROUP BY order_id)
SELECT d.courier_id,
       CAST(SUM({minutes('o.order_time', 'd.pickup_time')}) // NULLIF(COUNT(d.pickup_time), 0) AS BIGINT) AS avg_time
FROM o JOIN {DELIVERED} d ON d.order_id = o.order_id
GROUP BY d.courier_id
"""

PREP_TIME_PER_ORDER_SQL = f"""
SELECT l.order_id, COUNT(l.product_id) AS units,
       CAST({minutes('MIN(l.order_time)', 'ANY_VALUE(d.pickup_time)')} AS BIGINT) AS time_prepare
FROM order_lines l JOIN {DELIVERED} d ON d.order_id = l.order_id
GROUP BY l.order_id
"""

PREP_TIME_BY_SIZE_SQL = f"""
SELECT units, CAST(SUM(time_prepare) // NULLIF(COUNT(time_prepare), 0) AS BIGINT) AS avg_time_prepare
FROM ({PREP_TIME_PER_ORDER_SQL}) GROUP BY units ORDER BY units
"""

CUSTOMER_DISTANCE_SQL = f"""
SELECT l.customer_id, {half_up('SUM(d.distance_exact)', 'COUNT(d.distance_exact)')} AS avg_distance
FROM order_lines l JOIN {DELIVERED} d ON d.order_id = l.order_id
GROUP BY l.customer_id
"""

DURATION_SPREAD_SQL = f"""
SELECT CAST(MAX(duration_exact) - MIN(duration_exact) AS DOUBLE) AS delivery_time_diff
FROM ({CLEAN_DELIVERIES_EXACT})
"""

DELIVERY_SPEED_SQL = f"""
SELECT courier_id, order_id, CAST(distance_exact AS DOUBLE) AS distance,
       {half_up('distance_exact * 60', 'duration_exact')} AS avg_speed
FROM {DELIVERED}
"""

COURIER_SUCCESS_RATE_SQL = f"""
SELECT courier_id, CAST(COUNT(distance_exact) * 100 // COUNT(*) AS BIGINT) AS success_percentage
FROM ({CLEAN_DELIVERIES_EXACT}) GROUP BY courier_id
"""

COURIER_COMPLETION_RATE_SQL = f"""
SELECT courier_id,
       CAST(COUNT(*) FILTER (WHERE cancellation IS NULL) * 100 // COUNT(*) AS BIGINT) AS completion_percentage
FROM ({CLEAN_DELIVERIES_EXACT}) GROUP BY courier_id
"""

COURIER_HOURLY_LOAD_SQL = f"""
SELECT courier_id, CAST(hour(pickup_time) AS INTEGER) AS hour_of_day, COUNT(*) AS orders
FROM {DELIVERED} GROUP BY courier_id, hour_of_day
"""

COURIER_IDLE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT courier_id, CAST(pickup_time AS DATE) AS day FROM {DELIVERED}
           WHERE pickup_time IS NOT NULL),
g AS (SELECT courier_id, day, CAST(day - LAG(day) OVER (PARTITION BY courier_id ORDER BY day) AS INTEGER) AS gap
      FROM d)
SELECT courier_id, COUNT(*) AS active_days, MIN(day) AS first_day, MAX(day) AS last_day,
       MAX(gap) AS longest_gap_days
FROM g GROUP BY courier_id
"""
