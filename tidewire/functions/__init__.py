"""Column -> Column helpers: parsing, time buckets, rounding, labels."""

from tidewire.functions.json import decode_payload, decimal_text_to_double, object_keys
from tidewire.functions.labels import (
    location_label,
    pressure_anomaly,
    price_direction,
    wind_severity,
)
from tidewire.functions.numeric import (
    exact_mean_rounded,
    fit_intercept,
    fit_slope,
    magnitude,
    pearson,
    price_change,
    price_change_pct,
    round_half_even_exact,
    round_half_up,
)
from tidewire.functions.time import (
    bucket_floor,
    bucket_nearest,
    epoch_to_timestamp,
    parse_event_time,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "bucket_floor",
    "bucket_nearest",
    "decimal_text_to_double",
    "decode_payload",
    "epoch_to_timestamp",
    "exact_mean_rounded",
    "fit_intercept",
    "fit_slope",
    "location_label",
    "magnitude",
    "object_keys",
    "parse_event_time",
    "pearson",
    "pressure_anomaly",
    "price_change",
    "price_change_pct",
    "price_direction",
    "round_half_even_exact",
    "round_half_up",
    "utc_date",
    "utc_hour_start",
    "wind_severity",
]
