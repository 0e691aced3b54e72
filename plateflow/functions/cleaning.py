"""Turning raw feed text into typed values.

Feeds write a missing value in several ways (real null, '', 'null', 'NaN',
padded with spaces), numbers with or without units, and id lists such as
'2, 6' or ' 3 , 7 '. These helpers are plain Column expressions, so they run
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from raw text: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# Text that means "no value" once trimmed and lower-cased.
PLACEHOLDERS = ("", "null", "nan")

# Accepted unit spellings (lower-case) after a number.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("minutes", "minute", "mins")

# Exact type for sums and ratios of quantities: 18 integer and nine decimal digits.
QUANTITY_TYPE = "decimal(27,9)"

_ID_TOKEN = r"^[0-9]{1,18}$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_placeholder(c) -> Column:
    """True for null or for text that trimmed and lower-cased is a placeholder."""
    c = _col(c)
    return c.isNull() | F.lower(trimmed(c)).isin(*PLACEHOLDERS)


def null_if_placeholder(c) -> Column:
    """Null for a placeholder, else the original text, untrimmed."""
    c = _col(c)
    return F.when(~is_placeholder(c), c)


def parse_id_list(c) -> Column:
    """Comma-separated ids -> array<bigint>.

    Tokens are trimmed; a token of 1 to 18 decimal digits becomes its value and
    any other token is dropped. Repeats are kept. A placeholder gives an empty
    array, so callers never meet a null list.
    """
    c = _col(c)
    tokens = F.transform(F.split(c, ","), lambda t: trimmed(t))
    ids = F.transform(F.filter(tokens, lambda t: t.rlike(_ID_TOKEN)), lambda t: t.cast("bigint"))
    return F.when(is_placeholder(c), F.array().cast("array<bigint>")).otherwise(ids)


def bad_tokens(c) -> Column:
    """Number of trimmed tokens of a non-placeholder id list that are not all digits."""
    c = _col(c)
    tokens = F.transform(F.split(c, ","), lambda t: trimmed(t))
    n = F.size(F.filter(tokens, lambda t: ~t.rlike("^[0-9]+$")))
    return F.when(is_placeholder(c), F.lit(0)).otherwise(n)


def long_id_tokens(c) -> Column:
    """Number of all-digit tokens of an id list that are too long for an id column."""
    c = _col(c)
    tokens = F.transform(F.split(c, ","), lambda t: trimmed(t))
    return F.when(is_placeholder(c), F.lit(0)).otherwise(F.size(F.filter(tokens, lambda t: t.rlike("^[0-9]{19,}$"))))


def parse_quantity(c, units: tuple[str, ...]) -> Column:
    """Number with an optional known unit -> double of any size, else null.

    The trimmed, lower-cased text must be digits with an optional '.digits'
    part, optionally followed by spaces and one of ``units``. Anything else
    ('NaN', '', '3 mi', '7d') is null.
    """
    text = F.lower(trimmed(_col(c)))
    alternatives = "|".join(units)
    pattern = rf"^([0-9]+(\.[0-9]+)?) *({alternatives})?$"
    number = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern), number.cast("double"))


def parse_timestamp(c) -> Column:
    """Trimmed 'YYYY-MM-DD HH:MM:SS' -> timestamp_ntz when it is a real
    calendar date and time, else null."""
    text = trimmed(_col(c))
    return F.when(text.rlike(_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))
