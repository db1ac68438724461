"""Record validation as native column expressions over a VARIANT record.

A raw wire record is held as a ``VARIANT`` so the rules can tell a missing
key (SQL NULL from ``variant_get``) from an explicit JSON null
(``is_variant_null``) and see the JSON type of every value. Each rule
returns ``(value, error)`` columns: the typed value when the field passes,
and otherwise a readable message in the style of the wire API's own
validator ("must not be null", "Field required", ...). No Python runs on the
rows; every expression stays inside whole-stage code generation.

Principle: sloppiness is tolerated (numbers as strings, padded ids, lower
case currency), corruption is rejected with a reason (wrong types, garbage
timestamps, implausible instants, negative or non-finite money).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currencies revenue may be recorded in.
SUPPORTED_CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD", "JPY", "CHF", "SEK", "NOK", "DKK",
                        "NZD", "MXN")

MAX_AGE_DAYS = 730      # instants more than ~2 years before `now` are corrupt
MAX_SKEW_DAYS = 1       # tolerated clock skew into the future
MAX_REASON_LENGTH = 400
MAX_LISTED_ERRORS = 3
MAX_MONEY = "9999999999.99"   # largest value of decimal(12,2)
MAX_COUNT = "9223372036854775807"   # largest value of bigint

# Leading/trailing white space as Python's str.strip() sees it.
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# ISO 8601 calendar date with optional time and zone (extended form).
_ISO_TS = (r"^\d{4}-\d{2}-\d{2}"
           r"([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_LONG_FRACTION = r"^([+-]?\d*\.\d{3})\d+$"
_FRACTION = r"^[+-]?\d*\.0*[1-9]\d*$"
_INT_TEXT = r"^[+-]?\d+$"
_NON_FINITE = r"(?i)^[+-]?(s?nan|inf|infinity)$"
# Unix seconds representable as a calendar instant (years 1 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799
DAYS_PER_400_YEARS = 146_097
MOST_YEARS = 2_147_483_647   # a year beyond that has no number in messages

@dataclass(frozen=True)
class Raw:
    """Pre-computed views of one raw field, materialised as columns so the
    rules below reference them instead of re-deriving them (keeps the
    generated code small)."""
    v: Column       # VARIANT, SQL NULL when the key is missing
    t: Column       # JSON type name from schema_of_variant
    s: Column       # the value cast to string
    text: Column    # s with surrounding white space removed
    repr: Column    # Python-like repr for messages
    text_repr: Column    # the same of ``text``
    ptype: Column   # Python type name for messages


def field(record: Column, key: str) -> Column:
    """The raw VARIANT of a key: SQL NULL when the key is missing."""
    return F.variant_get(record, f"$.{key}", "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def strip(s: Column) -> Column:
    return F.regexp_replace(s, _STRIP, "")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def python_type(t: Column) -> Column:
    """Python type name of a JSON type, as the wire API would report it."""
    return (F.when(t == "VOID", "NoneType").when(t == "STRING", "str").when(t == "BOOLEAN", "bool")
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
            .when(t.startswith("OBJECT"), "dict").when(t.startswith("ARRAY"), "list")
            .otherwise("float"))


def python_repr(v: Column, t: Column, s: Column) -> Column:
    """A Python-like repr of the JSON value, for messages that quote it."""
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        s, r"\\", r"\\\\"), "\t", r"\\t"), "\n", r"\\n"), "\r", r"\\r")
    quoted = F.when((F.instr(escaped, "'") > 0) & (F.instr(escaped, '"') == 0),
                    F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'")))
    return (F.when(t == "STRING", quoted).when(t == "VOID", "None")
            .when(t == "BOOLEAN", F.when(s == "true", "True").otherwise("False"))
            .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(v))
            .otherwise(s))


def _is_number(t: Column) -> Column:
    return ~t.isin("STRING", "BOOLEAN", "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")


def _epoch_micros(seconds: Column) -> Column:
    """Unix seconds (decimal) to micros, rounded half-even like the wire API."""
    return F.bround(seconds * F.lit(1_000_000), 0).cast("long")


def _in_epoch_range(seconds: Column) -> Column:
    return (seconds >= F.lit(_MIN_EPOCH)) & (seconds <= F.lit(_MAX_EPOCH))


def _epoch_problem(v: Column) -> Column:
    """Why a number of seconds is no calendar instant: the year it would fall in."""
    seconds = F.try_variant_get(v, "$", "double")
    days = F.floor(F.greatest(F.least(seconds, F.lit(1e17)), F.lit(-1e17)) / 86_400)
    cycles = F.floor(days / DAYS_PER_400_YEARS)
    within = F.date_add(F.lit("1970-01-01").cast("date"), (days - cycles * DAYS_PER_400_YEARS).cast("int"))
    year = cycles * 400 + F.year(within)
    return F.when(F.abs(year) <= MOST_YEARS, F.concat(F.lit("year "), year.cast("string"), F.lit(" is out of range"))).when(
        F.abs(seconds) < 2.0 ** 63, "[Errno 75] Value too large for defined data type").otherwise(
        "timestamp out of range for platform time_t")


def _plausible(moment: Column, original: Column, low: Column, high: Column) -> Column:
    return (F.when(moment < low, F.concat(
        original, F.lit(f" is outside the plausible window (more than {MAX_AGE_DAYS // 365} "
                        "years in the past)")))
        .when(moment > high, F.concat(
            original, F.lit(f" is outside the plausible window (more than {MAX_SKEW_DAYS} "
                            "day in the future)"))))


# Each rule is split in two steps: ``*_value`` parses (null when the shape is
# wrong) and ``*_error`` explains, reading the parsed value back by column.

def str_value(r: Raw) -> Column:
    return F.when(r.t == "STRING", r.text)


def str_error(r: Raw, value: Column, nullable: bool = False) -> Column:
    err = F.when(r.v.isNull(), "Field required")
    if nullable:
        err = err.when(r.t == "VOID", F.lit(None))
    return (err.when(r.t == "VOID", "must not be null")
            .when(r.t != "STRING", F.concat(F.lit("must be a string, got "), r.ptype))
            .when(value == "", "must not be empty"))


def currency_value(r: Raw) -> Column:
    return F.upper(str_value(r))


def currency_error(r: Raw, value: Column) -> Column:
    return F.coalesce(str_error(r, value), F.when(
        ~value.isin(*SUPPORTED_CURRENCIES),
        F.concat(r.repr, F.lit(" is not a supported currency code"))))


def instant_value(r: Raw) -> Column:
    """Timestamp from ISO 8601 text, a digit string or a JSON number."""
    iso = F.when(r.text.rlike(_ISO_TS), F.regexp_replace(r.text, ",", ".").try_cast("timestamp"))
    digits = F.when(r.text.rlike(_INT_TEXT), r.text.try_cast("decimal(38,0)"))
    number = F.try_variant_get(r.v, "$", "decimal(38,9)")
    return (F.when(r.t == "STRING", F.coalesce(
                iso, F.when(_in_epoch_range(digits), F.timestamp_micros(_epoch_micros(digits)))))
            .when(_is_number(r.t),
                  F.when(_in_epoch_range(number), F.timestamp_micros(_epoch_micros(number)))))


def instant_shape_error(r: Raw, value: Column) -> Column:
    return (F.when(r.v.isNull(), "Field required")
            .when(r.t == "BOOLEAN", "must not be a boolean")
            .when(_is_number(r.t) & value.isNull(),
                  F.concat(F.lit("invalid unix timestamp "), r.repr, F.lit(": "), _epoch_problem(r.v)))
            .when(_is_number(r.t), F.lit(None))
            .when(r.t != "STRING", F.concat(F.lit("must be a timestamp, got "), r.ptype))
            .when(r.text == "", "must not be empty")
            .when(value.isNull(), F.concat(F.lit("unparseable timestamp "), r.repr,
                                           F.lit(" (expected ISO 8601 or unix epoch)"))))


def timestamp_error(r: Raw, value: Column, now: Column) -> Column:
    """Shape, then the plausible window [now - 730 days, now + 1 day]."""
    low = now - F.make_dt_interval(F.lit(MAX_AGE_DAYS))
    high = now + F.make_dt_interval(F.lit(MAX_SKEW_DAYS))
    return F.coalesce(instant_shape_error(r, value), _plausible(value, r.repr, low, high))


def date_value(r: Raw) -> Column:
    """'YYYY-MM-DD', else any accepted timestamp taken as its UTC date."""
    plain = F.when((r.t == "STRING") & r.text.rlike(_ISO_DATE), r.text.try_cast("date"))
    return F.coalesce(plain, F.to_date(instant_value(r)))


def date_error(r: Raw, value: Column, now: Column) -> Column:
    # a text that is no date is read, and quoted, without the white space around it
    trimmed = replace(r, repr=r.text_repr)
    shape = (F.when(r.v.isNull(), "Field required")
             .when(r.t == "VOID", "must be a date, got NoneType")
             .when(r.t.startswith("OBJECT") | r.t.startswith("ARRAY"),
                   F.concat(F.lit("must be a date, got "), r.ptype))
             .when(value.isNotNull(), F.lit(None))
             .otherwise(instant_shape_error(trimmed, value)))
    low = F.to_date(now - F.make_dt_interval(F.lit(MAX_AGE_DAYS)))
    high = F.to_date(now + F.make_dt_interval(F.lit(MAX_SKEW_DAYS)))
    return F.coalesce(shape, _plausible(value, r.repr, low, high))


def decimal_value(r: Raw) -> Column:
    """Exact decimal of a JSON number or numeric string (no binary float)."""
    return F.when(r.t == "STRING", r.text.try_cast("decimal(38,10)")).otherwise(
        F.try_variant_get(r.v, "$", "decimal(38,10)"))


def money_value(r: Raw) -> Column:
    """HALF_UP to cents, rounded once: the third decimal decides, so the text
    of a plain number is cut after it."""
    cut = F.when(r.text.rlike(_LONG_FRACTION), F.regexp_extract(r.text, _LONG_FRACTION, 1)
                 .try_cast("decimal(38,3)"))
    return F.round(F.coalesce(cut, decimal_value(r)), 2)


def money_error(r: Raw, value: Column) -> Column:
    return (F.when(r.v.isNull(), "Field required")
            .when(r.t == "VOID", "must not be null")
            .when(r.t == "BOOLEAN", "must not be a boolean")
            .when((r.t == "STRING") & (r.text == ""), "must not be empty")
            .when(((r.t == "STRING") & r.text.rlike(_NON_FINITE))
                  | ((r.t == "DOUBLE") & r.s.rlike(r"(?i)nan|inf")),
                  F.concat(F.lit("must be a finite amount, got "), r.repr))
            .when((r.t == "STRING") & value.isNull(),
                  F.concat(F.lit("not a valid amount: "), r.repr))
            .when(~_is_number(r.t) & (r.t != "STRING"),
                  F.concat(F.lit("must be a number, got "), r.ptype))
            .when(value.isNull() | (value > F.lit(MAX_MONEY).cast("decimal(12,2)")),
                  "amount out of range")
            .when(value < 0, "Input should be greater than or equal to 0"))


def count_value(r: Raw) -> Column:
    return decimal_value(r)


def count_error(r: Raw, value: Column) -> Column:
    return (F.when(r.v.isNull(), "Field required")
            .when(r.t == "VOID", "must not be null")
            .when(r.t == "BOOLEAN", "must not be a boolean")
            .when((r.t == "STRING") & (r.text == ""), "must not be empty")
            .when(~_is_number(r.t) & (r.t != "STRING"),
                  F.concat(F.lit("must be an integer, got "), r.ptype))
            .when(value.isNull(), F.concat(F.lit("not a valid integer: "), r.repr))
            .when((value != F.floor(value)) | r.text.rlike(_FRACTION),
                  F.concat(F.lit("must be a whole number, got "), r.repr))
            .when(value > F.lit(MAX_COUNT).cast("decimal(20,0)"), "count out of range")
            .when(value < 0, "Input should be greater than or equal to 0"))


def describe(arr: Column, limit: int = MAX_LISTED_ERRORS) -> Column:
    """'key: message' parts in field order; first three joined by '; ',
    then ' (+N more)'; cut to 400 characters with '...'. Null without parts."""
    n = F.size(arr)
    summary = F.concat(F.array_join(F.slice(arr, 1, limit), "; "),
                       F.when(n > limit, F.concat(F.lit(" (+"), (n - limit).cast("string"),
                                                  F.lit(" more)"))).otherwise(F.lit("")))
    cut = F.when(F.length(summary) > MAX_REASON_LENGTH,
                 F.concat(F.substring(summary, 1, MAX_REASON_LENGTH - 3), F.lit("...")))
    return F.when(n > 0, F.coalesce(cut, summary))


def reference_now(now: dt.datetime | str | None) -> Column:
    """The validation clock as a literal column; naive values are UTC."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        return F.lit(now).cast("timestamp")
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now).cast("timestamp")
