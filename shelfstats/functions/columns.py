"""Scalar Column expressions shared by the operators.

All helpers are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never call back into Python.  They accept a
Column or a column name and return a Column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction such as ".5".  Exponents, "NaN", "Infinity", currency
# signs and thousands separators are deliberately not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The Unicode white-space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, the en quad to hair space range,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_SPACES = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Characters of a plain decimal number other than digits, as they may remain
# once the digits are removed.
_NUMBER_REMAINDERS = ("", ".", "+", "-", "+.", "-.")

# Default product rules: the first lowercase substring that matches wins.
DEFAULT_CATEGORY_RULES: tuple[tuple[str, str], ...] = (("egg", "Egg"), ("bread", "Bread"))
DEFAULT_CATEGORY = "Other"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Trim Unicode white space (no-break spaces included) from both ends."""
    return F.trim(_col(c), F.lit(UNICODE_SPACES))


def _plain_digits(text: Column) -> Column:
    """Digits with only a sign and a dot left over; with a successful cast
    this is exactly DECIMAL_PATTERN, checked without a regular expression."""
    remainder = F.translate(text, "0123456789", "")
    return remainder.isin(*_NUMBER_REMAINDERS) & (F.length(text) > F.length(remainder))


def is_decimal(c: ColumnOrName) -> Column:
    """Whether trimmed text is a plain decimal number (DECIMAL_PATTERN)."""
    text = strip_ws(c)
    return _plain_digits(text) & text.try_cast("double").isNotNull()


def to_number(c: ColumnOrName, default: float | None = None) -> Column:
    """Read trimmed text as a double when it is a plain decimal number.

    Anything else ("", "N/A", "$4.19", "250,000+", "-", null) gives
    ``default``, which is null unless given.
    """
    text = strip_ws(c)
    value = F.when(_plain_digits(text), text.try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))


def pad_id(c: ColumnOrName, width: int = 8) -> Column:
    """Left-pad an id with zeros to ``width`` characters, never truncating."""
    col = _col(c)
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)


def classify(
    c: ColumnOrName,
    rules: Sequence[tuple[str, str]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Product category from the first rule whose word the lowercased text contains."""
    text = F.lower(_col(c))
    expr = None
    for word, label in rules:
        cond = text.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    # A null description matches no rule and falls to the default.
    return expr.otherwise(F.lit(default))


def size_quantity(c: ColumnOrName) -> Column:
    """First run of digits and dots in a size as a double, else -1."""
    run = F.regexp_extract(_col(c), r"[0-9.]+", 0)
    return F.coalesce(F.nullif(run, F.lit("")).try_cast("double"), F.lit(-1.0))


def size_uom(c: ColumnOrName) -> Column:
    """Unit of measure: the size from its first ASCII letter on, trimmed.

    A size without letters gives "unit"; a null or blank size stays null.
    """
    col = _col(c)
    tail = strip_ws(F.regexp_extract(col, r"(?s)[A-Za-z].*", 0))
    return F.when(strip_ws(col) != "", F.coalesce(F.nullif(tail, F.lit("")), F.lit("unit")))


def unit_price(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Price over quantity; null when the quantity is zero."""
    return F.try_divide(_col(price), _col(quantity))


def full_address(address: ColumnOrName, city: ColumnOrName, state: ColumnOrName) -> Column:
    """Geocoder query text: "street, city, ST, USA", a null part printing as nan."""
    parts = [F.coalesce(_col(p), F.lit("nan")) for p in (address, city, state)]
    return F.concat_ws(", ", *parts, F.lit("USA"))


def extract_zip(c: ColumnOrName) -> Column:
    """First five consecutive digits, else null."""
    return F.nullif(F.regexp_extract(_col(c), r"([0-9]{5})", 1), F.lit(""))


def search_radius(population: ColumnOrName) -> Column:
    """Store search radius in miles, smaller for more populous ZIPs."""
    pop = F.coalesce(_col(population), F.lit(0.0))
    return (
        F.when(pop > 100000, 15)
        .when(pop > 50000, 25)
        .when(pop > 20000, 50)
        .otherwise(100)
        .cast("int")
    )


def join_categories(c: ColumnOrName) -> Column:
    """Category array as ", "-joined text; null or empty gives ""."""
    return F.coalesce(F.array_join(_col(c), ", "), F.lit(""))


def tokenize(c: ColumnOrName) -> Column:
    """Lowercase and split on any Unicode white space."""
    return F.split(F.lower(_col(c)), r"(?U)\s+")


def clean_token(c: ColumnOrName) -> Column:
    """Keep only the ASCII letters a-z of a lowercased token."""
    return F.regexp_replace(_col(c), r"[^a-z]", "")


def parse_ymd(c: ColumnOrName) -> Column:
    """Parse year-month-day text with dashes; month and day may be unpadded.

    Impossible dates such as 2025-02-30 and any other format give null.
    """
    col = _col(c)
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(col, "yyyy-M-d")
    )


def promo_frequency(promos: ColumnOrName, total: ColumnOrName) -> Column:
    """Share of promoted observations rounded to cents, half to even; 0 for none."""
    share = F.coalesce(F.try_divide(_col(promos), _col(total)), F.lit(0.0))
    return F.rint(share * 100) / 100


def keyword_count(m: ColumnOrName, key: ColumnOrName) -> Column:
    """Value of ``key`` in a keyword map, 0 when absent or the map is null."""
    return F.coalesce(F.try_element_at(_col(m), _col(key)), F.lit(0).cast("bigint"))


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    col = _col(d)
    return F.date_sub(col, (F.dayofweek(col) + 5) % 7)
