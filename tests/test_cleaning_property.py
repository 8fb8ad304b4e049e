"""Cleaning against a plain-Python rendering of its rules on random logs.

The logs are made up for the test: few products and stores so that keys
repeat, dirty prices and sizes (no-break spaces included), odd stock
levels, null dates and ids that lost their leading zeros.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfstats.operators.cleaning import CLEAN_COLUMNS, clean_observations
from shelfstats.sources.schemas import PRICE_OBSERVATIONS

SPACES = "  "
PRICES = st.one_of(
    st.none(), st.sampled_from(["", "0", "N/A", "$4.19", "1,5", " 3.49 ", "2.", ".5", "-1", "+2.5", " 2 "]),
    st.decimals(min_value=0, max_value=20, places=2).map(str),
)
SIZES = st.one_of(st.none(), st.sampled_from(["12 ct", "1/2 gal", "each", "12", "fl. oz 8", "", " ", ".", "6 ct / 2 oz ", "1.2.3 lb", "12\u00a0ct\u00a0"]))
STOCK = st.one_of(st.none(), st.sampled_from(["HIGH", "LOW", "unknown", "Unknown", "TEMPORARILY_OUT_OF_STOCK"]))
DESCRIPTIONS = st.one_of(st.none(), st.sampled_from(["Large Eggs", "Rye BREAD", "Milk", "Veggie Bread", "egg bites"]))
DAYS = st.one_of(st.none(), st.sampled_from([dt.date(2025, 3, d) for d in (1, 2, 3)]))
ROW = st.tuples(
    st.sampled_from(["p1", "p2"]), st.sampled_from(["1", "00000001", "12345678", "7"]),
    PRICES, PRICES, STOCK, SIZES, DESCRIPTIONS, DAYS,
)

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def number(text):
    if text is None:
        return 0.0
    t = text.strip()
    return float(t) if _DECIMAL.fullmatch(t) else 0.0


def quantity(size):
    m = re.search(r"[0-9.]+", size or "")
    try:
        return float(m.group(0)) if m else -1.0
    except ValueError:
        return -1.0


def uom(size):
    if size is None or size.strip() == "":
        return None
    m = re.search(r"[A-Za-z].*", size, re.S)
    return m.group(0).strip() if m and m.group(0).strip() else "unit"


def category(desc):
    low = (desc or "").lower()
    return "Egg" if "egg" in low else "Bread" if "bread" in low else "Other"


def brute_force(rows):
    kept = {}
    for seq, (product, store, regular, promo, stock, size, desc, day) in enumerate(rows):
        r, p = number(regular), number(promo)
        if stock is not None and stock.lower() == "unknown" and r == 0 and p == 0:
            continue
        key = (product, store.zfill(8), day)
        if key not in kept:
            q = quantity(size)
            kept[key] = (seq, category(desc), q, uom(size), r, p, None if q == 0 else r / q, None if q == 0 else p / q)
    return sorted(kept.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_cleaning_matches_its_rules(spark, rows):
    data = [
        (product, "u", "B", desc, "Dairy", store, regular, promo, stock, size, "UNIT", day, seq)
        for seq, (product, store, regular, promo, stock, size, desc, day) in enumerate(rows)
    ]
    clean = clean_observations(spark.createDataFrame(data, PRICE_OBSERVATIONS))
    assert clean.columns == CLEAN_COLUMNS
    got = sorted(
        (r["ingest_seq"], r["product_category"], r["quantity"], r["uom"], r["regular_price"], r["promo_price"],
         r["price_per_unit"], r["promo_price_per_unit"])
        for r in clean.collect()
    )
    assert got == brute_force(rows)
