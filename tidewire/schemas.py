"""Declared schemas of the topic payloads and the stored layer tables.

Every input field is nullable: payloads are parsed permissively and a bad
message becomes a row of nulls rather than an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic log, as a Kafka source or its Parquet stand-in delivers them.
TOPIC_LOG = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Payload of a price tick message.
TICK_PAYLOAD = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("market_id", T.StringType()),
        T.StructField("token_id", T.StringType()),
        T.StructField("yes_price", T.DoubleType()),
    ]
)

# The eight measures of a weather observation, with their stored types.
MEASURES: list[tuple[str, T.DataType]] = [
    ("windSpeed", T.DoubleType()),
    ("windGust", T.DoubleType()),
    ("windDirection", T.DoubleType()),
    ("pressureSeaLevel", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("precipitationProbability", T.IntegerType()),
    ("temperature", T.DoubleType()),
    ("weatherCode", T.IntegerType()),
]
MEASURE_NAMES = [name for name, _ in MEASURES]

# Payload of a weather observation message (and of a backfill line).
OBSERVATION_PAYLOAD = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("forecast_time", T.StringType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in MEASURES]
)

# Bronze tables: the decoded payload plus the topic offset and the event time.
BRONZE_TICKS = T.StructType(
    [T.StructField("seq", T.LongType())]
    + list(TICK_PAYLOAD.fields)
    + [T.StructField("event_time", T.TimestampType())]
)
BRONZE_OBSERVATIONS = T.StructType(
    [T.StructField("seq", T.LongType())]
    + list(OBSERVATION_PAYLOAD.fields)
    + [T.StructField("event_time", T.TimestampType())]
)

SILVER_TICK_COLUMNS = [
    "seq",
    "event_time",
    "market_id",
    "yes_price",
    "prev_price",
    "price_change",
    "price_change_pct",
    "price_direction",
]

SILVER_TICKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("market_id", T.StringType()),
        T.StructField("yes_price", T.DoubleType()),
        T.StructField("prev_price", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("price_change_pct", T.DoubleType()),
        T.StructField("price_direction", T.StringType()),
    ]
)

SILVER_OBSERVATION_COLUMNS = [
    "seq",
    "event_time",
    "location_id",
    "forecast_time",
    "windSpeed",
    "windGust",
    "windDirection",
    "pressureSeaLevel",
    "pressure_anomaly",
    "humidity",
    "precipitationProbability",
    "temperature",
    "weatherCode",
    "wind_severity",
]

SILVER_OBSERVATIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("forecast_time", T.StringType()),
        T.StructField("windSpeed", T.DoubleType()),
        T.StructField("windGust", T.DoubleType()),
        T.StructField("windDirection", T.DoubleType()),
        T.StructField("pressureSeaLevel", T.DoubleType()),
        T.StructField("pressure_anomaly", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("precipitationProbability", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("weatherCode", T.IntegerType()),
        T.StructField("wind_severity", T.StringType()),
    ]
)

GOLD_MOVES = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("market_id", T.StringType()),
        T.StructField("yes_price", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("price_change_pct", T.DoubleType()),
        T.StructField("abs_change_pct", T.DoubleType()),
        T.StructField("price_direction", T.StringType()),
    ]
)

# Stored endpoint responses, the input of the response normalizers.
QUOTE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("market_id", T.StringType()),
        T.StructField("token_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
FORECAST_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
