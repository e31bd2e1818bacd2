"""Classification and display helpers for prices and weather."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.functions.numeric import round_half_even_exact

GALE_WIND = 17.0
# Wind-severity classes, checked from the top: the class applies from its
# lower bound (inclusive) upward.  Anything below 7, or a null speed, is CALM.
WIND_SEVERITY_THRESHOLDS: list[tuple[float, str]] = [
    (33.0, "HURRICANE"),
    (GALE_WIND, "GALE"),
    (7.0, "MODERATE"),
]
WIND_SEVERITY_DEFAULT = "CALM"

# Standard sea-level pressure in hPa, the base of the pressure anomaly.
STANDARD_PRESSURE_HPA = 1013.25


def wind_severity(speed: Column) -> Column:
    """Wind-severity class of a wind speed."""
    expr = None
    for bound, label in WIND_SEVERITY_THRESHOLDS:
        cond = speed >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(WIND_SEVERITY_DEFAULT)


def pressure_anomaly(pressure: Column, base: float = STANDARD_PRESSURE_HPA) -> Column:
    """Pressure minus the standard pressure, at 2 places half up; null stays null."""
    return F.round(pressure - F.lit(base), 2)


def price_direction(change: Column) -> Column:
    """'UP', 'DOWN' or 'FLAT' by the sign of a (rounded) price change."""
    return F.when(change > 0, "UP").when(change < 0, "DOWN").otherwise("FLAT")


def location_label(location_id: Column) -> Column:
    """Readable name of a location id: underscores become spaces, a letter at
    the start or after a non-letter is upper-cased and all others lower-cased
    (``port_velmora`` gives ``Port Velmora``)."""
    text = F.translate(location_id, "_", " ")
    chars = F.split(text, "")
    n = F.size(chars)

    def char_at(i: Column) -> Column:
        return F.element_at(chars, i)

    def fix(i: Column) -> Column:
        c = char_at(i)
        prev = F.when(i > 1, char_at(i - 1))
        starts_word = prev.isNull() | ~prev.rlike(r"^\p{L}$")
        return F.when(starts_word, F.upper(c)).otherwise(F.lower(c))

    label = F.array_join(F.transform(F.sequence(F.lit(1), n), fix), "")
    return F.when(location_id.isNull(), None).when(n == 0, F.lit("")).otherwise(label)


def fixed_text(x: Column, places: int) -> Column:
    """``x`` with ``places`` decimals (exact binary value, ties to even), no grouping."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def signed_text(x: Column, places: int) -> Column:
    """As :func:`fixed_text` with the sign always shown (``+0.5``, ``-1.2``)."""
    text = fixed_text(x, places)
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def percent_text(share: Column, places: int = 1, signed: bool = False) -> Column:
    """A share as percent text: ``0.123`` gives ``12.3%``."""
    scaled = share * F.lit(100.0)
    body = signed_text(scaled, places) if signed else fixed_text(scaled, places)
    return F.concat(body, F.lit("%"))


def month_day_text(t: Column) -> Column:
    """An instant as its UTC calendar day, ``Mon DD`` in English."""
    from tidewire.functions.time import utc_date

    return F.date_format(utc_date(t), "MMM dd")


__all__ = [
    "STANDARD_PRESSURE_HPA",
    "WIND_SEVERITY_THRESHOLDS",
    "fixed_text",
    "location_label",
    "month_day_text",
    "percent_text",
    "pressure_anomaly",
    "price_direction",
    "round_half_even_exact",
    "signed_text",
    "wind_severity",
]
