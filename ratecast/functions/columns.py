"""Column expressions for the rating features.

Every function returns a ``Column`` built from built-in Spark SQL functions, so
feature plans stay inside the JVM (no Python workers) and fuse into whole-stage
code generation.  Functions whose name starts with ``checked_`` raise an error
for input the rating jobs must refuse; their ``is_valid_``/``try_`` partners
return a flag or null instead, for validation reports.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecast.session import DEFAULT_AS_OF, as_of_seconds

# Text of a decimal number: optional sign, digits with an optional fraction or
# a bare fraction, optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# Text of a whole number, as the price tier may be written.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Sign-up dates: four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Marker that identifies a header line of a concatenated export.
HEADER_MARKER = "business_id"

# Fixed levels of the one-hot features, in column order.
NOISE_LEVELS = {"is_quiet": "quiet", "is_average": "average",
                "is_loud": "loud", "is_very_loud": "very_loud"}
ATTIRE_LEVELS = {"is_casual": "casual", "is_dressy": "dressy", "is_formal": "formal"}
# Dress code as an ordered number; anything else is 0.
ATTIRE_ORDER = {"casual": 1, "dressy": 2, "formal": 3}

PRICE_KEY = "RestaurantsPriceRange2"
NOISE_KEY = "NoiseLevel"
ATTIRE_KEY = "RestaurantsAttire"
DEFAULT_PRICE = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require(value: Column, ok: Column, message: str) -> Column:
    """``value`` where ``ok`` holds, otherwise fail the query with ``message``."""
    return F.when(ok, value).otherwise(F.raise_error(F.lit(message)))


def require_not_null(c: Column | str, name: str) -> Column:
    """The column itself, failing the query on a null."""
    col = _col(c)
    return require(col, col.isNotNull(), f"missing value in required field {name}")


# --- text fields -----------------------------------------------------------

def is_header_row(*fields: Column | str) -> Column:
    """True when any field contains the header marker (null fields never do)."""
    hits = [F.coalesce(_col(f).contains(HEADER_MARKER), F.lit(False)) for f in fields]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def try_number(text: Column | str) -> Column:
    """The numeric value of decimal text, or null when it is not a number."""
    t = _col(text)
    digits = F.regexp_extract(t, NUMBER_PATTERN, 1)
    return F.when(t.rlike(NUMBER_PATTERN), digits.cast("double"))


def checked_number(text: Column | str, name: str) -> Column:
    """The numeric value of decimal text; fails the query on anything else."""
    t = _col(text)
    return require(try_number(t), F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False)),
                   f"{name} is not a number")


# --- dates -----------------------------------------------------------------

def is_valid_date_text(text: Column | str) -> Column:
    """True for year-month-day text naming a real calendar date."""
    t = _col(text)
    y, m, d = (F.regexp_extract(t, DATE_PATTERN, k).try_cast("int") for k in (1, 2, 3))
    month_ok = m.between(1, 12)
    first = F.make_date(y, F.when(month_ok, m).otherwise(F.lit(1)), F.lit(1))
    day_ok = d.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.coalesce(t.rlike(DATE_PATTERN) & month_ok & day_ok, F.lit(False))


def try_date(text: Column | str) -> Column:
    """The date named by year-month-day text (padded or not), else null."""
    t = _col(text)
    y, m, d = (F.regexp_extract(t, DATE_PATTERN, k).try_cast("int") for k in (1, 2, 3))
    return F.when(is_valid_date_text(t), F.make_date(y, m, d))


def checked_date(text: Column | str, name: str) -> Column:
    """The date named by year-month-day text; fails on nulls and other forms."""
    t = _col(text)
    return require(try_date(t), is_valid_date_text(t),
                   f"{name} is not a year-month-day date")


def tenure_days(sign_up: Column | str, as_of: str | datetime = DEFAULT_AS_OF) -> Column:
    """Fractional days from midnight UTC of the sign-up date to ``as_of``.

    Not truncated, and negative for sign-ups after ``as_of``.
    """
    seconds = F.lit(as_of_seconds(as_of))
    start = F.unix_date(_col(sign_up)).cast("double") * F.lit(86400.0)
    return (seconds - start) / F.lit(86400.0)


# --- attributes (semi-structured JSON) --------------------------------------

def parse_attributes(text: Column | str) -> Column:
    """Attribute JSON text as a variant; null for null text or JSON null.

    Malformed JSON fails the query, and so does a top level that is neither an
    object nor null.
    """
    t = _col(text)
    v = F.parse_json(t)
    top_ok = is_object_or_null_json(t)
    parsed = F.when(~F.is_variant_null(v), v)
    return F.when(t.isNull(), F.lit(None)).otherwise(
        require(parsed, top_ok, "attributes is not a JSON object"))


def is_object_or_null_json(text: Column | str) -> Column:
    """True when (valid) JSON text is an object or the literal null."""
    t = _col(text)
    return t.rlike(r"^\s*\{") | t.rlike(r"^\s*null\s*$")


def is_valid_attributes(text: Column | str) -> Column:
    """True when attribute text is null, JSON null or a JSON object."""
    t = _col(text)
    return t.isNull() | (F.try_parse_json(t).isNotNull() & is_object_or_null_json(t))


def attribute(attrs: Column | str, key: str) -> Column:
    """The variant value of a top-level attribute key, or null when absent."""
    return F.try_variant_get(_col(attrs), f"$.{key}", "variant")


def _integer_kind(v: Column) -> Column:
    return F.schema_of_variant(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_valid_price(attrs: Column | str) -> Column:
    """False only when the price tier is present, not null and not a whole number in int range."""
    v = attribute(attrs, PRICE_KEY)
    text = F.try_variant_get(v, "$", "string")
    absent = v.isNull() | F.is_variant_null(v)
    as_text = (F.schema_of_variant(v) == "STRING") & text.rlike(INTEGER_PATTERN)
    in_range = F.trim(text).try_cast("int").isNotNull()
    return F.coalesce(absent | ((_integer_kind(v) | as_text) & in_range), F.lit(False))


def price_tier(attrs: Column | str) -> Column:
    """Integer value of the top-level price tier; 2 when absent or null.

    Accepts a JSON integer or text of digits (optional sign, white space
    around); any other value fails the query.
    """
    v = attribute(attrs, PRICE_KEY)
    absent = v.isNull() | F.is_variant_null(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(absent, F.lit(DEFAULT_PRICE))
        .when(_integer_kind(v), F.variant_get(v, "$", "int"))
        .when((F.schema_of_variant(v) == "STRING") & text.rlike(INTEGER_PATTERN),
              F.regexp_extract(text, INTEGER_PATTERN, 1).cast("int"))
        .otherwise(F.raise_error(F.lit(f"{PRICE_KEY} is not a whole number")))
    ).cast("int")


def level_flag(attrs: Column | str, key: str, level: str) -> Column:
    """1 when the top-level ``key`` is exactly the JSON string ``level``, else 0."""
    v = attribute(attrs, key)
    is_string = F.schema_of_variant(v) == "STRING"
    text = F.try_variant_get(v, "$", "string")
    return F.coalesce((is_string & (text == F.lit(level))).cast("int"), F.lit(0))


def one_hot(attrs: Column | str, key: str, levels: dict[str, str]) -> list[Column]:
    """One 0/1 column per fixed level, named by the keys of ``levels``."""
    return [level_flag(attrs, key, level).alias(name) for name, level in levels.items()]


def attire_ordinal(attrs: Column | str) -> Column:
    """Dress code as casual 1, dressy 2, formal 3, otherwise 0."""
    out = F.lit(0)
    for level, rank in ATTIRE_ORDER.items():
        out = out + level_flag(attrs, ATTIRE_KEY, level) * F.lit(rank)
    return out.cast("int")


def attribute_count(attrs: Column | str) -> Column:
    """Number of top-level keys of the attributes object; 0 when absent."""
    m = _as_map(_col(attrs))
    return F.when(m.isNull(), F.lit(0)).otherwise(F.size(m)).cast("int")


def _as_map(v: Column) -> Column:
    return v.try_cast("map<string,variant>")


def true_attribute_count(attrs: Column | str) -> Column:
    """Values equal to the JSON string True, counted through nested objects.

    A breadth-first walk over object levels: each round counts the values of
    the current frontier that are the string True, then replaces the frontier
    with the values of those that are objects.  Arrays are not entered, and
    booleans or text holding an object never count.  One round per opening
    brace in the JSON text is enough for any depth.
    """
    a = _col(attrs)
    rounds = F.greatest(
        F.lit(1),
        F.length(F.to_json(a)) - F.length(F.regexp_replace(F.to_json(a), r"\{", "")),
    )
    counted = F.aggregate(
        F.sequence(F.lit(1), rounds),
        F.struct(
            F.coalesce(F.map_values(_as_map(a)), F.array().cast("array<variant>")).alias("frontier"),
            F.lit(0).alias("n"),
        ),
        lambda acc, _: F.struct(
            F.flatten(F.transform(
                acc["frontier"],
                lambda x: F.coalesce(F.map_values(_as_map(x)), F.array().cast("array<variant>")),
            )).alias("frontier"),
            (acc["n"] + F.size(F.filter(acc["frontier"], lambda x: F.to_json(x) == F.lit('"True"')))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return F.when(a.isNull(), F.lit(0)).otherwise(counted).cast("int")


# --- categories -------------------------------------------------------------

def category_size(categories: Column | str) -> Column:
    """Characters (code points) of the categories text; 0 when null."""
    return F.coalesce(F.char_length(_col(categories)), F.lit(0)).cast("int")


def listed_category_size(categories: Column | str) -> Column:
    """Elements of a semi-structured categories list, or characters of a text; 0 for null."""
    v = _col(categories)
    return F.coalesce(F.size(v.try_cast("array<variant>")), F.char_length(F.try_variant_get(v, "$", "string")), F.lit(0)).cast("int")


def category_count_split(categories: Column | str) -> Column:
    """Non-empty comma-separated pieces after trimming white space; 0 when null."""
    pieces = F.transform(F.split(_col(categories), ","),
                         lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.coalesce(F.size(F.filter(pieces, lambda p: p != F.lit(""))), F.lit(0)).cast("int")


# --- check-ins --------------------------------------------------------------

def map_total(slots: Column | str) -> Column:
    """Sum of all values of a slot-to-count map; 0 for an empty map."""
    return F.aggregate(F.map_values(_col(slots)), F.lit(0).cast("bigint"),
                       lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint")))
