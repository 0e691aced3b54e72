"""DuckDB statements stating what the courier planning jobs return."""

from plateflow.plans.delivery_sql import DELIVERED

DELIVERIES_UNDER_WAY_SQL = f"""
WITH d AS (SELECT pickup_time AS s, pickup_time + to_microseconds(CAST(CAST(duration_exact AS DOUBLE) * 60000000 AS BIGINT)) AS e
           FROM {DELIVERED} WHERE pickup_time IS NOT NULL AND duration_exact > 0),
 at_pickup AS (SELECT t.s, (SELECT COUNT(*) FROM d WHERE d.s <= t.s AND d.e > t.s) AS n FROM (SELECT DISTINCT s FROM d) t),
 days AS (SELECT CAST(s AS DATE) AS delivery_day, COUNT(*) AS deliveries FROM d GROUP BY 1)
SELECT delivery_day, deliveries, n AS peak, s AS peak_time
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CAST(s AS DATE) ORDER BY n DESC, s) AS place FROM at_pickup)
JOIN days ON delivery_day = CAST(s AS DATE) WHERE place = 1
"""

COURIER_PAYROLL_SQL = f"""
SELECT courier_id, CAST(date_trunc('month', pickup_time) AS DATE) AS pay_month, COUNT(*) AS deliveries,
       CAST(SUM(distance_exact) AS DOUBLE) AS total_km, CAST(ROUND(SUM(distance_exact) * 0.3, 2) AS DOUBLE) AS pay
FROM {DELIVERED}
WHERE courier_id IN (SELECT courier_id FROM couriers) AND pickup_time IS NOT NULL AND distance_exact IS NOT NULL
GROUP BY 1, 2
"""
