"""DuckDB statements stating what the ingredient jobs return."""

from plateflow.plans.kitchen_sql import (
    CLEAN_ORDER_LINES_SQL, DELIVERED_LINES, NUMBER_ORDER_LINES_SQL, RECIPE_ITEMS_NAMED_SQL, id_list,
)

_SORTED = "ORDER BY lower(ingredient_name), ingredient_name"

STANDARD_INGREDIENTS_SQL = f"""
SELECT p.product_id, p.product_name, r.ingredients
FROM products p JOIN (
  SELECT product_id, string_agg(ingredient_name, ', ' {_SORTED}) AS ingredients
  FROM ({RECIPE_ITEMS_NAMED_SQL}) GROUP BY product_id) r ON r.product_id = p.product_id
"""

TOP_EXTRA_SQL = f"""
SELECT u.id AS extra_id, i.ingredient_name, COUNT(*) AS times
FROM (SELECT UNNEST({id_list('extras')}) AS id FROM order_lines) u
JOIN ingredients i ON i.ingredient_id = u.id
GROUP BY u.id, i.ingredient_name ORDER BY times DESC, extra_id LIMIT 1
"""

TOP_EXCLUSION_SQL = f"""
SELECT u.id AS exclusion_id, i.ingredient_name, COUNT(*) AS times
FROM (SELECT UNNEST({id_list('exclusions')}) AS id FROM order_lines) u
JOIN ingredients i ON i.ingredient_id = u.id
GROUP BY u.id, i.ingredient_name ORDER BY times DESC, exclusion_id LIMIT 1
"""


def _names(column: str) -> str:
    return f"""
  SELECT u.record_id, string_agg(i.ingredient_name, ', ' {_SORTED}) AS names
  FROM (SELECT record_id, UNNEST({id_list(column)}) AS id FROM n) u
  JOIN ingredients i ON i.ingredient_id = u.id GROUP BY u.record_id"""


LINE_LABELS_SQL = f"""
WITH n AS ({NUMBER_ORDER_LINES_SQL}), x AS ({_names('exclusions')}), e AS ({_names('extras')})
SELECT n.*, p.product_name
       || CASE WHEN n.exclusions IS NULL THEN '' ELSE ' - Exclude ' || x.names END
       || CASE WHEN n.extras IS NULL THEN '' ELSE ' - Extra ' || e.names END AS order_item
FROM n JOIN products p ON p.product_id = n.product_id
LEFT JOIN x ON x.record_id = n.record_id LEFT JOIN e ON e.record_id = n.record_id
"""

LINE_INGREDIENTS_SQL = f"""
WITH n AS ({NUMBER_ORDER_LINES_SQL}),
bag AS (
  SELECT n.record_id, r.ingredient_name FROM n JOIN ({RECIPE_ITEMS_NAMED_SQL}) r ON r.product_id = n.product_id
  WHERE NOT list_contains({id_list('n.exclusions')}, r.ingredient_id)
  UNION ALL
  SELECT u.record_id, i.ingredient_name
  FROM (SELECT record_id, UNNEST({id_list('extras')}) AS id FROM n) u
  JOIN ingredients i ON i.ingredient_id = u.id),
counted AS (SELECT record_id, ingredient_name, COUNT(*) AS c FROM bag GROUP BY record_id, ingredient_name),
lists AS (
  SELECT record_id, string_agg(CASE WHEN c = 2 THEN '2x' || ingredient_name ELSE ingredient_name END,
                               ', ' {_SORTED}) AS items
  FROM counted GROUP BY record_id)
SELECT n.*, p.product_name || ': ' || l.items AS ingredient_list
FROM n JOIN products p ON p.product_id = n.product_id JOIN lists l ON l.record_id = n.record_id
"""

ORDER_TICKETS_SQL = f"""
WITH n AS ({NUMBER_ORDER_LINES_SQL}),
bag AS (
  SELECT n.record_id, r.ingredient_name FROM n JOIN ({RECIPE_ITEMS_NAMED_SQL}) r ON r.product_id = n.product_id
  WHERE NOT list_contains({id_list('n.exclusions')}, r.ingredient_id)
  UNION ALL
  SELECT u.record_id, i.ingredient_name
  FROM (SELECT record_id, UNNEST({id_list('extras')}) AS id FROM n) u JOIN ingredients i ON i.ingredient_id = u.id),
counted AS (SELECT record_id, ingredient_name, COUNT(*) AS c FROM bag GROUP BY record_id, ingredient_name),
lists AS (
  SELECT record_id, string_agg(CASE WHEN c > 1 THEN c || 'x' || ingredient_name ELSE ingredient_name END, ', ' {_SORTED}) AS items
  FROM counted GROUP BY record_id)
SELECT n.order_id, p.product_name || ': ' || l.items AS item, COUNT(*) AS copies
FROM n JOIN products p ON p.product_id = n.product_id JOIN lists l ON l.record_id = n.record_id GROUP BY 1, 2
"""

INGREDIENT_USAGE_SQL = f"""
SELECT r.ingredient_name,
       CAST(SUM(CASE WHEN list_contains({id_list('l.extras')}, r.ingredient_id) THEN 2
                     WHEN list_contains({id_list('l.exclusions')}, r.ingredient_id) THEN 0 ELSE 1 END)
            AS BIGINT) AS total_times
FROM ({CLEAN_ORDER_LINES_SQL}) l JOIN ({RECIPE_ITEMS_NAMED_SQL}) r ON r.product_id = l.product_id
GROUP BY r.ingredient_name ORDER BY total_times DESC
"""

INGREDIENT_USAGE_DELIVERED_SQL = f"""
WITH d AS (
  SELECT l.* FROM ({DELIVERED_LINES}) l WHERE l.product_id IN (SELECT product_id FROM products)),
bag AS (
  SELECT r.ingredient_name FROM d JOIN ({RECIPE_ITEMS_NAMED_SQL}) r ON r.product_id = d.product_id
  WHERE NOT list_contains({id_list('d.exclusions')}, r.ingredient_id)
  UNION ALL
  SELECT i.ingredient_name FROM (SELECT UNNEST({id_list('extras')}) AS id FROM d) u
  JOIN ingredients i ON i.ingredient_id = u.id)
SELECT ingredient_name, COUNT(*) AS total_times FROM bag GROUP BY ingredient_name
"""

TOP_EXTRA_PER_PRODUCT_SQL = f"""
WITH c AS (
  SELECT p.product_id, p.product_name, i.ingredient_id AS extra_id, i.ingredient_name, COUNT(*) AS times
  FROM (SELECT product_id, UNNEST({id_list('extras')}) AS id FROM order_lines) u
  JOIN products p ON p.product_id = u.product_id JOIN ingredients i ON i.ingredient_id = u.id
  GROUP BY ALL)
SELECT product_id, product_name, extra_id, ingredient_name, times FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY times DESC, extra_id) AS rn FROM c)
WHERE rn = 1
"""

WEEKLY_INGREDIENT_USAGE_SQL = f"""
WITH d AS (
  SELECT l.*, CAST((CAST(l.order_time AS DATE) - DATE '2020-01-01') // 7 + 1 AS INTEGER) AS week
  FROM ({DELIVERED_LINES}) l WHERE l.product_id IN (SELECT product_id FROM products)),
bag AS (
  SELECT d.week, r.ingredient_name FROM d JOIN ({RECIPE_ITEMS_NAMED_SQL}) r ON r.product_id = d.product_id
  WHERE NOT list_contains({id_list('d.exclusions')}, r.ingredient_id)
  UNION ALL
  SELECT u.week, i.ingredient_name FROM (SELECT week, UNNEST({id_list('extras')}) AS id FROM d) u
  JOIN ingredients i ON i.ingredient_id = u.id)
SELECT week, ingredient_name, COUNT(*) AS quantity FROM bag GROUP BY week, ingredient_name
"""
