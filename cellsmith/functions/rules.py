"""Value-type rules, semantic patterns, keyword groups and label lists.

Rules are plain data (ordered lists of name and pattern) so callers can pass
their own; the helpers turn them into ``CASE WHEN`` chains that Spark
evaluates inside whole-stage code generation.  Patterns use Java regular
expressions and are anchored with ``^`` because ``rlike`` searches anywhere.
``[0-9]`` is used rather than ``\\d`` so that only ASCII digits count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellsmith.functions.text import strip

# Value types, tried in this order on the stripped value.
INTEGER = "INTEGER (LONG)"
REAL = "REAL"
DATE = "DATE/TIME"
TEXT = "TEXT"
VALUE_TYPE_ORDER = [INTEGER, REAL, DATE, TEXT]

VALUE_TYPE_RULES: list[tuple[str, str]] = [
    (REAL, r"^[0-9]+\.[0-9]+$"),
    (INTEGER, r"^-?[0-9]{1,10}$"),
    (DATE, r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"),
    (DATE, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}"),
]
# Values that count as missing (compared unstripped) and the stripped value
# that receives no type at all.
EMPTY_VALUES = ["", "No Data"]
UNTYPED_VALUE = "No Data"

# Semantic format patterns, tried in this order on the lower-cased value.
SEMANTIC_PATTERN_RULES: list[tuple[str, str, str | None]] = [
    ("website", r"^https?://[!$-_a-z]", None),
    ("phone_number",
     r"^(\+[0-9]{1,2}\s?)?1?-?\.?\s?\(?[0-9]{3}\)?[\s.-]?[0-9]{3}[\s.-]?[0-9]{4}", None),
    ("lat_lon_cord", r"^\([0-9]+.?[0-9]*, -?[0-9]+.?[0-9]*\)", None),
    ("building_classification", r"^[a-z][0-9][-()0-9a-z]", None),
    # A ZIP code unless it is all zeros or has a zero extension.
    ("zip_code", r"^[0-9]{5}", r"^(00000|[0-9]{5}-?0000)"),
]

# Keyword groups in priority order: a value gets the first group having one
# of its space-separated tokens.
KEYWORD_RULES: list[tuple[str, list[str]]] = [
    ("park_playground", ["park", "playground"]),
    ("college_name", ["college", "institution", "university", "institute"]),
    ("school_name", ["academy", "school", "campus", "language", "learning"]),
    ("street_name", ["avenue", "place", "street", "st", "court"]),
]

OTHER = "other"

# The 24 semantic labels, in the order reports list them.
SEMANTIC_LABELS = [
    "person_name", "business_name", "phone_number", "address", "street_name",
    "city", "neighborhood", "lat_lon_cord", "zip_code", "borough",
    "school_name", "color", "car_make", "city_agency", "area_of_study",
    "subject_in_school", "school_level", "college_name", "website",
    "building_classification", "vehicle_type", "location_type",
    "park_playground", "other",
]

# Labels a dictionary term can carry, with the priority of each vocabulary:
# a higher priority wins when a term is listed under several labels.
DICTIONARY_PRIORITY = {
    "city": 0, "subject_in_school": 1, "school_level": 2, "neighborhood": 3,
    "area_of_study": 4, "borough": 5, "city_agency": 6, "vehicle_type": 7,
    "car_make": 8, "location_type": 9, "color": 10,
}
DICTIONARY_LABELS = list(DICTIONARY_PRIORITY)

# Hints that take over the weight of leftover values when predicting.
NAME_HINTS = ["street_name", "business_name", "person_name"]
ADDRESS_HINT = "address"


def value_type(value: Column, rules: Sequence[tuple[str, str]] = VALUE_TYPE_RULES) -> Column:
    """Value type of a raw cell: first matching rule on the stripped value,
    NULL for ``No Data``, otherwise TEXT."""
    stripped = strip(value)
    expr = F.when(stripped == F.lit(UNTYPED_VALUE), F.lit(None).cast("string"))
    for name, pattern in rules:
        expr = expr.when(stripped.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit(TEXT))


def is_empty(value: Column) -> Column:
    """Missing cell: exactly '' or 'No Data' (not stripped)."""
    return value.isin(EMPTY_VALUES)


def pattern_type(value: Column,
                 rules: Sequence[tuple[str, str, str | None]] = SEMANTIC_PATTERN_RULES) -> Column:
    """First semantic format pattern matching the lower-cased value, or NULL."""
    lowered = F.lower(value)
    expr = None
    for name, pattern, unless in rules:
        cond = lowered.rlike(pattern)
        if unless:
            cond = cond & ~lowered.rlike(unless)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def keyword_type(value: Column,
                 rules: Sequence[tuple[str, Sequence[str]]] = KEYWORD_RULES) -> Column:
    """First keyword group with a token of the lower-cased value, or NULL.

    Tokens come from splitting on single spaces, so punctuation stays
    attached and a keyword containing a space can never match.
    """
    for _, words in rules:
        for word in words:
            if " " in word:
                raise ValueError(f"keyword {word!r} contains a space and can never match a token")
    toks = F.split(F.lower(value), " ", -1)
    expr = None
    for name, words in rules:
        cond = F.arrays_overlap(toks, F.array(*[F.lit(w) for w in words]))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def type_rank(type_col: Column) -> Column:
    """Position of a value type in the report order (integer, real, date, text)."""
    expr = None
    for i, name in enumerate(VALUE_TYPE_ORDER):
        cond = type_col == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(VALUE_TYPE_ORDER)))


def ordered_types(types_col: Column) -> Column:
    """Sort an array of value types into the report order."""
    return F.filter(F.array(*[F.lit(t) for t in VALUE_TYPE_ORDER]),
                    lambda t: F.array_contains(types_col, t))
