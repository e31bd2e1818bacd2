"""Stored endpoint responses to topic records, and records to messages.

Each response is assessed on its own: accepted responses become tick or
observation records, the rest get one rejection reason, and every response
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.json import STRICT, decimal_text_to_double, finite, object_keys, parse_object
from tidewire.schemas import MEASURES, OBSERVATION_PAYLOAD, TICK_PAYLOAD

# Price keys of a quote body: the first present key wins, even with a null value.
QUOTE_PRICE_KEYS = ["mid_price", "mid"]

_QUOTE_BODY = T.StructType([T.StructField(k, T.StringType()) for k in QUOTE_PRICE_KEYS])
_FORECAST_BODY = T.StructType(
    [
        T.StructField(
            "timelines",
            T.StructType([T.StructField("minutely", T.ArrayType(T.StringType()))]),
        )
    ]
)
_ENTRY = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("values", T.StructType([T.StructField(name, dtype) for name, dtype in MEASURES])),
    ]
)


def _status_ok(status: Column) -> Column:
    return status.isNotNull() & (status >= 200) & (status <= 399) & (status != 429)


def _reason(status: Column) -> Column:
    return (
        F.when(status.isNull(), "no_response")
        .when(status == 429, "rate_limited")
        .when(status >= 400, "http_error")
        .otherwise("malformed")
    )


def _quote_price(body: Column) -> Column:
    """The chosen price of a quote body as a double, or null when it does not
    convert or neither key is present."""
    parsed = parse_object(body, _QUOTE_BODY)
    keys = F.when(parsed.isNotNull(), object_keys(body))
    chosen = F.when(F.array_contains(keys, "mid_price"), parsed["mid_price"]).when(
        F.array_contains(keys, "mid"), parsed["mid"]
    )
    return decimal_text_to_double(chosen)


def _fenced(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` plus ``value`` as column ``name``, computed once per row: it
    comes out of a one-element ``explode``, so filters on it are not pushed
    below and do not parse the body again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def assess_quotes(responses: DataFrame) -> DataFrame:
    """Quote responses with ``yes_price`` and ``accepted``."""
    priced = _fenced(responses, _quote_price(F.col("body")), "yes_price")
    return priced.withColumn("accepted", _status_ok(F.col("status")) & F.col("yes_price").isNotNull())


def normalize_quotes(responses: DataFrame) -> DataFrame:
    """Accepted quote responses as tick records."""
    return assess_quotes(responses).filter("accepted").select(
        "response_id", "ts", "market_id", "token_id", "yes_price"
    )


def forecast_entries(body: Column) -> Column:
    """The minutely entries of a forecast body as JSON texts, null for entries
    that aren't objects; null when the body has no such list.

    Read as a text, a JSON string and an object can look alike.  A string that
    looks like an object with keys needs a backslash for each quote, so only
    bodies with one are parsed again for the types of their entries.
    """
    entries = parse_object(body, _FORECAST_BODY)["timelines"]["minutely"]
    typed = F.try_variant_get(F.try_parse_json(body), "$.timelines.minutely", "array<variant>")
    objects = F.zip_with(entries, typed, lambda e, t: F.when(F.schema_of_variant(t).startswith("OBJECT"), e))
    return F.when(body.contains("\\"), objects).otherwise(entries)


def forecast_entry(text: Column) -> Column:
    """One minutely entry as (time, values); values is null unless it is an object."""
    return F.from_json(text, _ENTRY, STRICT)


def assess_forecasts(responses: DataFrame) -> DataFrame:
    """Forecast responses with the first minutely entry decoded and ``accepted``.

    The (possibly large) body is parsed once, keeping only the text of the
    first minutely entry; a body that is not a JSON object has no timeline,
    so it fails the entry checks by itself.
    """
    with_first = _fenced(responses, F.try_element_at(forecast_entries(F.col("body")), F.lit(1)), "_first")
    with_entry = _fenced(with_first, forecast_entry(F.col("_first")), "_entry")
    usable = F.array_contains(object_keys(F.col("_first")), "time") & F.col("_entry.values").isNotNull()
    return with_entry.withColumn(
        "accepted", _status_ok(F.col("status")) & F.coalesce(usable, F.lit(False))
    ).drop("_first")


def _measure(name: str, dtype: T.DataType) -> Column:
    value = F.col(f"_entry.values.{name}")
    return (finite(value) if isinstance(dtype, T.DoubleType) else value).alias(name)


def normalize_forecasts(responses: DataFrame) -> DataFrame:
    """Accepted forecast responses as observation records.  A number too large
    for a double is null, as a message could not carry it."""
    return assess_forecasts(responses).filter("accepted").select(
        "response_id",
        "ts",
        "location_id",
        F.col("_entry.time").alias("forecast_time"),
        *[_measure(name, dtype) for name, dtype in MEASURES],
    )


def reject_responses(quotes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Responses not accepted by either normalizer, with their reason."""
    q = assess_quotes(quotes).filter(~F.col("accepted")).select(
        F.lit("quotes").alias("source"), "response_id", "status", _reason(F.col("status")).alias("reason")
    )
    f = assess_forecasts(forecasts).filter(~F.col("accepted")).select(
        F.lit("forecasts").alias("source"),
        "response_id",
        "status",
        _reason(F.col("status")).alias("reason"),
    )
    return q.unionByName(f)


def encode_records(records: DataFrame, schema: T.StructType) -> Column:
    """UTF-8 JSON bytes of the schema's fields of each record, nulls kept."""
    payload = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


def encode_ticks(records: DataFrame) -> DataFrame:
    """Tick records as price-topic messages: (response_id, value)."""
    return records.select("response_id", encode_records(records, TICK_PAYLOAD).alias("value"))


def encode_observations(records: DataFrame) -> DataFrame:
    """Observation records as observation-topic messages: (response_id, value)."""
    return records.select(
        "response_id", encode_records(records, OBSERVATION_PAYLOAD).alias("value")
    )
