"""DuckDB statements stating what the kitchen cleaning and staging jobs return.

The cleaning rules are spelled out once here as SQL fragments (in DuckDB's
dialect) and reused by the statements of the delivery, ingredient and
pricing jobs.
"""

# Characters trimmed from raw text: space, tab, line feed, vertical tab, form feed, carriage return.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def placeholder(col: str) -> str:
    return f"({col} IS NULL OR lower(trim({col}, {WS})) IN ('', 'null', 'nan'))"


def clean_text(col: str) -> str:
    return f"(CASE WHEN NOT {placeholder(col)} THEN {col} END)"


def id_list(col: str) -> str:
    """Digit tokens of a comma list as LIST(BIGINT); empty for a placeholder."""
    tokens = f"list_transform(string_split({col}, ','), lambda t: trim(t, {WS}))"
    digits = f"list_filter({tokens}, lambda t: regexp_full_match(t, '[0-9]{{1,18}}'))"
    return (f"(CASE WHEN {placeholder(col)} THEN []::BIGINT[] "
            f"ELSE list_transform({digits}, lambda t: CAST(t AS BIGINT)) END)")


def quantity(col: str, units: str) -> str:
    text = f"lower(trim({col}, {WS}))"
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]+(\\.[0-9]+)? *({units})?') "
            f"THEN CAST(regexp_extract({text}, '^[0-9]+(\\.[0-9]+)?') AS DECIMAL(18,9)) END)")


def pickup(col: str) -> str:
    text = f"trim({col}, {WS})"
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)")


CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, customer_id, product_id, {clean_text('exclusions')} AS exclusions,
       {clean_text('extras')} AS extras, order_time
FROM order_lines
"""

# Cleaned deliveries keeping exact decimals for distance and duration.
CLEAN_DELIVERIES_EXACT = f"""
SELECT order_id, courier_id, {pickup('pickup_time')} AS pickup_time,
       {quantity('distance', 'km')} AS distance_exact,
       {quantity('duration', 'minutes|minute|mins')} AS duration_exact,
       {clean_text('cancellation')} AS cancellation
FROM deliveries
"""

CLEAN_DELIVERIES_SQL = f"""
SELECT order_id, courier_id, pickup_time, CAST(distance_exact AS DOUBLE) AS distance,
       CAST(duration_exact AS DOUBLE) AS duration, cancellation
FROM ({CLEAN_DELIVERIES_EXACT})
"""

RECIPE_ITEMS_SQL = f"""
SELECT product_id, UNNEST({id_list('toppings')}) AS ingredient_id FROM recipes
"""

RECIPE_ITEMS_NAMED_SQL = f"""
SELECT r.product_id, r.ingredient_id, i.ingredient_name
FROM ({RECIPE_ITEMS_SQL}) r JOIN ingredients i ON i.ingredient_id = r.ingredient_id
"""

NUMBER_ORDER_LINES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY order_time NULLS FIRST, order_id NULLS FIRST, customer_id NULLS FIRST,
         product_id NULLS FIRST, exclusions NULLS FIRST, extras NULLS FIRST) AS record_id,
       order_id, customer_id, product_id, {clean_text('exclusions')} AS exclusions,
       {clean_text('extras')} AS extras, order_time
FROM order_lines
"""

LINE_EXTRAS_SQL = f"""
SELECT record_id, UNNEST({id_list('extras')}) AS extra_id FROM ({NUMBER_ORDER_LINES_SQL})
"""

LINE_EXCLUSIONS_SQL = f"""
SELECT record_id, UNNEST({id_list('exclusions')}) AS exclusion_id FROM ({NUMBER_ORDER_LINES_SQL})
"""

# Lines of orders with a non-cancelled delivery row.
DELIVERED_LINES = f"""
SELECT * FROM order_lines
WHERE order_id IN (SELECT order_id FROM ({CLEAN_DELIVERIES_EXACT}) WHERE cancellation IS NULL)
"""
