"""Wire schemas of the four sources and record validation.

Each source is a list of fields ``(wire key, output column, rule)``. One
``select`` evaluates every rule on the record VARIANT and yields the typed
columns (null unless the record is valid), ``valid``, ``bad_fields`` (the
failing wire keys) and ``error_reason`` (the readable text stored with a
quarantined record). Extra keys are ignored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions import validation as V


@dataclass(frozen=True)
class Field:
    key: str
    column: str
    rule: str   # str, optional_str, currency, timestamp, date, money, count
    other_key: str | None = None   # serves when ``key`` is absent


SCHEMAS: dict[str, tuple[Field, ...]] = {
    "campaigns": (
        Field("campaign_id", "campaign_id", "str", "external_id"),
        Field("campaign_name", "name", "str", "name"),
        Field("channel", "channel", "str"),
        Field("platform", "platform", "str"),
    ),
    "ad_spend": (
        Field("campaign_id", "campaign_id", "str"),
        Field("date", "date", "date"),
        Field("spend_usd", "spend", "money"),
        Field("impressions", "impressions", "count"),
        Field("clicks", "clicks", "count"),
    ),
    "touchpoints": (
        Field("event_id", "event_id", "str"),
        Field("user_id", "user_id", "str"),
        Field("campaign_id", "campaign_id", "optional_str"),
        Field("channel", "channel", "str"),
        Field("event_type", "touch_type", "str"),
        Field("timestamp", "occurred_at", "timestamp"),
    ),
    "conversions": (
        Field("order_id", "order_id", "str"),
        Field("customer_id", "customer_id", "str"),
        Field("created_at", "occurred_at", "timestamp"),
        Field("amount", "revenue", "money"),
        Field("currency", "currency", "currency"),
    ),
}

# Published column order of each source's validated records.
OUTPUT_COLUMNS = {
    "campaigns": ("campaign_id", "name", "channel", "platform"),
    "ad_spend": ("campaign_id", "date", "spend", "impressions", "clicks"),
    "touchpoints": ("event_id", "user_id", "campaign_id", "channel", "touch_type", "occurred_at"),
    "conversions": ("order_id", "customer_id", "revenue", "currency", "occurred_at"),
}

# The natural key a source is deduplicated and upserted on (output columns).
NATURAL_KEYS = {
    "campaigns": ("campaign_id",),
    "ad_spend": ("campaign_id", "date"),
    "touchpoints": ("event_id",),
    "conversions": ("order_id",),
}


_VALUE = {
    "str": V.str_value, "optional_str": V.str_value, "currency": V.currency_value,
    "timestamp": V.instant_value, "date": V.date_value, "money": V.money_value,
    "count": V.count_value,
}


def _error(rule: str, r: V.Raw, value: Column, now: Column) -> Column:
    if rule == "str":
        return V.str_error(r, value)
    if rule == "optional_str":
        return V.str_error(r, value, nullable=True)
    if rule == "currency":
        return V.currency_error(r, value)
    if rule == "timestamp":
        return V.timestamp_error(r, value, now)
    if rule == "date":
        return V.date_error(r, value, now)
    if rule == "money":
        return V.money_error(r, value)
    if rule == "count":
        return V.count_error(r, value)
    raise ValueError(f"unknown rule {rule!r}")


def _raw(i: int, views: Column | None = None) -> V.Raw:
    """The views of field ``i``: plain columns, whose messages stay empty, or the
    fields of a struct ``views``, whose messages quote the value."""
    v, t, s, x = (F.col(f"_{c}{i}") if views is None else views[f"_{c}{i}"] for c in "vtsx")
    if views is None:
        return V.Raw(v, t, s, x, *[F.lit("")] * 3)
    return V.Raw(v, t, s, x, V.python_repr(v, t, s), V.python_repr(v, t, x), V.python_type(t))


def validate_records(records: DataFrame, source: str,
                     now: dt.datetime | str | None = None) -> DataFrame:
    """Validate the ``record`` VARIANT of every row against ``source``'s schema.

    Keeps every input column and adds the typed output columns, ``valid``,
    ``bad_fields``, ``error_reason``, ``payload`` (the record as JSON) and,
    for touchpoints, ``organic`` (campaign_id was an explicit JSON null).

    The work is staged in projections (raw views, parsed values, failing fields,
    outcome) so shared sub-expressions are computed once per record. Every record
    is tested, but only rejected ones are explained: the reason is computed in a
    ``transform`` over an array that is null for valid records, which also keeps
    the long message rules out of the generated code.
    """
    if source not in SCHEMAS:
        raise ValueError(f"unknown source {source!r}")
    fields = SCHEMAS[source]
    now_col = V.reference_now(now)
    base_cols = records.columns
    rec = F.col("record")
    # stage 1: the raw value of every key, its JSON type and its text
    renamed = {f.key: V.field(rec, f.key).isNull() & V.field(rec, f.other_key).isNotNull()
               for f in fields if f.other_key}
    stage = records.select(
        "*", *[(F.when(renamed[f.key], V.field(rec, f.other_key)).otherwise(V.field(rec, f.key))
                if f.other_key else V.field(rec, f.key)).alias(f"_v{i}") for i, f in enumerate(fields)],
        *[F.when(renamed[f.key], f.other_key).otherwise(f.key).alias(f"_k{i}")
          for i, f in enumerate(fields) if f.other_key])
    stage = stage.select("*", *[c for i, _ in enumerate(fields) for c in (
        V.json_type(F.col(f"_v{i}")).alias(f"_t{i}"), V.as_string(F.col(f"_v{i}")).alias(f"_s{i}"))])
    stage = stage.select("*", *[V.strip(F.col(f"_s{i}")).alias(f"_x{i}")
                                for i, _ in enumerate(fields)])
    # stage 2: parsed values
    stage = stage.select("*", *[_VALUE[f.rule](_raw(i)).alias(f"_val{i}")
                                for i, f in enumerate(fields)])
    # stage 3: which fields fail
    stage = stage.select("*", *[_error(f.rule, _raw(i), F.col(f"_val{i}"), now_col).isNotNull().alias(f"_b{i}")
                                for i, f in enumerate(fields)])
    fields_ok = ~reduce(or_, (F.col(f"_b{i}") for i, _ in enumerate(fields)))
    at = {f.key: i for i, f in enumerate(fields)}
    more_clicks = F.lit(False)
    if source == "ad_spend":
        clicks, imps = (F.col(f"_val{at[key]}").try_cast("long") for key in ("clicks", "impressions"))
        more_clicks = F.coalesce(fields_ok & (clicks > imps), F.lit(False))
    stage = stage.select("*", more_clicks.alias("_more_clicks"), (fields_ok & ~more_clicks).alias("_valid"))
    # stage 4: outcome, typed columns, reason
    valid = F.col("_valid")
    names = {f.key: F.col(f"_k{i}") if f.other_key else F.lit(f.key) for i, f in enumerate(fields)}
    bad = [F.when(F.col(f"_b{i}"), names[f.key]) for i, f in enumerate(fields)]
    bad.append(F.when(F.col("_more_clicks"), F.lit("<record>")))
    typed = []
    for i, f in enumerate(fields):
        v = F.col(f"_val{i}")
        if f.rule == "money":
            v = v.try_cast("decimal(12,2)")
        elif f.rule == "count":
            v = v.try_cast("long")
        typed.append(F.when(valid, v).alias(f.column))
    extra = []
    if source == "touchpoints":
        extra.append(F.when(valid, F.col(f"_t{at['campaign_id']}") == "VOID").alias("organic"))

    def reasons(views: Column) -> Column:
        """'key: message' of every failing field; a concat with a null message is null."""
        parts = [F.concat(views[f"_k{i}"] if f.other_key else F.lit(f.key), F.lit(": "),
                          _error(f.rule, _raw(i, views), views[f"_val{i}"], now_col)) for i, f in enumerate(fields)]
        if source == "ad_spend":
            clicks, imps = (views[f"_val{at[key]}"].cast("decimal(38,0)").cast("string") for key in ("clicks", "impressions"))
            parts.append(F.when(views["_more_clicks"], F.concat(
                F.lit("<record>: clicks ("), clicks, F.lit(") cannot exceed impressions ("), imps, F.lit(")"))))
        return F.array_compact(F.array(*parts))

    views = F.struct(*[c for c in stage.columns if c.startswith("_") and c not in base_cols])
    explained = F.get(F.transform(F.when(~valid, F.array(views)), reasons), F.lit(0))
    return stage.select(
        *base_cols, *typed, *extra, valid.alias("valid"), F.array_compact(F.array(*bad)).alias("bad_fields"),
        explained.alias("_reasons"), F.to_json(rec).alias("payload")).select(
        *base_cols, *[f.column for f in fields], *(["organic"] if extra else []), "valid", "bad_fields",
        V.describe(F.col("_reasons")).alias("error_reason"), "payload")


def published(validated: DataFrame, source: str) -> DataFrame:
    return validated.select("delivery_id", "page", "position", *OUTPUT_COLUMNS[source], "valid",
                            "bad_fields")


def route(validated: DataFrame) -> DataFrame:
    """Split decision of every record: 'load' or 'quarantine' with its reason."""
    return validated.select(
        "source", "delivery_id", "page", "position",
        F.when(F.col("valid"), "load").otherwise("quarantine").alias("route"),
        F.col("payload").alias("raw_payload"), "error_reason")
