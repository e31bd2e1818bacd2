"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes one query straight from the raw tables, registered as
views under their own names (``price_messages``, ``weather_messages``,
``weather_backfill``, ``quote_responses``, ``forecast_responses``).  They are
an independent statement of the results, written without the Spark code's
tricks (a plain ``lag`` per market, grouping by the payload bytes, plain
joins), and the tests compare the Spark queries with them.
"""

from __future__ import annotations


def _text(field: str) -> str:
    """A JSON field as text: strings unquoted, other values as JSON text."""
    return (
        f"CASE json_type(j, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{field}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.{field}') AS VARCHAR) END"
    )


def _double(field: str) -> str:
    """A JSON number field as a double; any other JSON type gives null."""
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN TRY_CAST(json_extract(j, '$.{field}') AS DOUBLE) END"
    )


def _int(field: str) -> str:
    """A JSON integer field as an int; fractions, exponents and others give null."""
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(j, '$.{field}') AS INTEGER) END"
    )


def _event_time(ts: str) -> str:
    """ISO-8601 text to a UTC timestamp; text without an offset is UTC."""
    t = ts
    return (
        f"CASE WHEN regexp_matches({t}, "
        r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') "
        f"THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({t}, "
        r"'(Z|[+-]\d{2}:?\d{2})$') "
        f"THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ)) END"
    )


def _object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) AND json_type(CAST({text} AS JSON)) = 'OBJECT' THEN CAST({text} AS JSON) END"


_MEASURES = [
    ("windSpeed", _double),
    ("windGust", _double),
    ("windDirection", _double),
    ("pressureSeaLevel", _double),
    ("humidity", _int),
    ("precipitationProbability", _int),
    ("temperature", _double),
    ("weatherCode", _int),
]

_OBS_FIELDS = ",\n    ".join(
    [f"{_text(f)} AS {f}" for f in ("ts", "location_id", "forecast_time")]
    + [f"{conv(name)} AS {name}" for name, conv in _MEASURES]
)

BRONZE_TICKS_CTE = f"""
bronze_ticks AS (
  SELECT seq, ts, market_id, token_id, yes_price, {_event_time('ts')} AS event_time
  FROM (
    SELECT kafka_offset AS seq, {_text('ts')} AS ts, {_text('market_id')} AS market_id,
           {_text('token_id')} AS token_id, {_double('yes_price')} AS yes_price
    FROM (SELECT kafka_offset, {_object('TRY(decode(value))')} AS j FROM price_messages)
  )
)"""

LIVE_OBSERVATIONS_CTE = f"""
live_obs AS (
  SELECT seq, ts, location_id, forecast_time, windSpeed, windGust, windDirection, pressureSeaLevel,
         humidity, precipitationProbability, temperature, weatherCode, {_event_time('ts')} AS event_time
  FROM (
    SELECT kafka_offset AS seq,
    {_OBS_FIELDS}
    FROM (SELECT kafka_offset, {_object('TRY(decode(value))')} AS j FROM weather_messages)
  )
)"""

BACKFILL_OBSERVATIONS_CTE = f"""
backfill_obs AS (
  SELECT seq, ts, location_id, forecast_time, windSpeed, windGust, windDirection, pressureSeaLevel,
         humidity, precipitationProbability, temperature, weatherCode, {_event_time('ts')} AS event_time
  FROM (
    SELECT CAST(NULL AS BIGINT) AS seq,
    {_OBS_FIELDS}
    FROM (SELECT {_object('line')} AS j FROM weather_backfill
          WHERE NOT regexp_matches(line, '^\\s*$'))
  )
)"""

SILVER_TICKS_CTE = """
silver_ticks AS (
  SELECT seq, event_time, market_id, yes_price, prev_price,
         CAST(printf('%.4f', yes_price - prev_price) AS DOUBLE) + 0.0 AS price_change,
         CASE WHEN prev_price <> 0
              THEN CAST(printf('%.2f', (yes_price - prev_price) / prev_price * 100) AS DOUBLE) + 0.0
         END AS price_change_pct,
         CASE WHEN CAST(printf('%.4f', yes_price - prev_price) AS DOUBLE) > 0 THEN 'UP'
              WHEN CAST(printf('%.4f', yes_price - prev_price) AS DOUBLE) < 0 THEN 'DOWN'
              ELSE 'FLAT' END AS price_direction
  FROM (
    SELECT seq, event_time, market_id, yes_price,
           lag(yes_price) OVER (PARTITION BY market_id ORDER BY event_time, seq) AS prev_price
    FROM bronze_ticks
    WHERE market_id IS NOT NULL AND event_time IS NOT NULL AND yes_price IS NOT NULL
  )
  WHERE prev_price IS NOT NULL
)"""

SILVER_OBSERVATIONS_CTE = """
bronze_obs AS (SELECT * FROM live_obs UNION ALL SELECT * FROM backfill_obs),
silver_obs AS (
  SELECT seq, event_time, location_id, forecast_time, windSpeed, windGust, windDirection,
         pressureSeaLevel, round(pressureSeaLevel - 1013.25, 2) AS pressure_anomaly, humidity,
         precipitationProbability, temperature, weatherCode,
         CASE WHEN windSpeed >= 33 THEN 'HURRICANE' WHEN windSpeed >= 17 THEN 'GALE'
              WHEN windSpeed >= 7 THEN 'MODERATE' ELSE 'CALM' END AS wind_severity
  FROM bronze_obs
)"""

MOVES_CTE = """
moves AS (
  SELECT event_time, market_id, yes_price, price_change, price_change_pct,
         round(abs(price_change_pct), 2) AS abs_change_pct, price_direction
  FROM silver_ticks
  WHERE abs(price_change_pct) > 5
)"""


def _floor_window(t: str) -> str:
    return f"CAST(floor(floor(epoch({t})) / 1800) * 1800 AS BIGINT)"


def _nearest_window(t: str) -> str:
    return f"CAST(round_even(epoch_us({t}) / 1800000000.0, 0) AS BIGINT) * 1800"


def _exact_mean(x: str, places: int) -> str:
    """Exact mean of the values, rounded once half away from zero."""
    s = f"sum(CAST(round({x} * 1e8) AS HUGEINT))"
    n = f"count({x})"
    return (
        f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) * {10 ** places} + {n} * 100000000) "
        f"// (2 * {n} * 100000000)) / {float(10 ** places)} END"
    )


TICK_WINDOWS_CTE = f"""
tick_windows AS (
  SELECT {_floor_window('event_time')} AS window_ts, market_id,
         avg(yes_price) AS avg_yes_price, count(*) AS tick_count
  FROM silver_ticks GROUP BY ALL
)"""

OBSERVATION_WINDOWS_CTE = f"""
observation_windows AS (
  SELECT {_floor_window('event_time')} AS window_ts, location_id,
         avg(windSpeed) AS avg_wind_speed, avg(pressureSeaLevel) AS avg_pressure,
         avg(humidity) AS avg_humidity, avg(precipitationProbability) AS avg_precip_prob
  FROM silver_obs WHERE event_time IS NOT NULL GROUP BY ALL
)"""

SERVING_WINDOWS_CTE = f"""
serving_windows AS (
  SELECT {_floor_window('event_time')} AS window_ts, location_id,
         avg(pressureSeaLevel) AS avg_pressure, avg(windSpeed) AS avg_wind_speed,
         avg(humidity) AS avg_humidity, avg(temperature) AS avg_temperature
  FROM silver_obs WHERE event_time IS NOT NULL GROUP BY ALL
)"""

PAIRS_CTE = """
pairs AS (
  SELECT t.market_id, w.location_id, t.window_ts, t.avg_yes_price, w.avg_pressure
  FROM tick_windows t JOIN serving_windows w USING (window_ts)
  WHERE t.avg_yes_price IS NOT NULL AND w.avg_pressure IS NOT NULL AND w.location_id IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_TICKS = (BRONZE_TICKS_CTE, SILVER_TICKS_CTE)
_OBS = (LIVE_OBSERVATIONS_CTE, BACKFILL_OBSERVATIONS_CTE, SILVER_OBSERVATIONS_CTE)

BRONZE_OBSERVATIONS_SQL = _with(LIVE_OBSERVATIONS_CTE, BACKFILL_OBSERVATIONS_CTE) + """
SELECT * FROM live_obs UNION ALL SELECT * FROM backfill_obs"""

SILVER_PRICE_CHANGES_SQL = _with(*_TICKS) + "\nSELECT * FROM silver_ticks"

SILVER_OBSERVATIONS_SQL = _with(*_OBS) + "\nSELECT * FROM silver_obs"

LATEST_PRICE_PER_MARKET_SQL = _with(*_TICKS) + """
SELECT market_id, arg_max(event_time, (event_time, seq)) AS event_time,
       arg_max(yes_price, (event_time, seq)) AS yes_price, max_by(seq, (event_time, seq)) AS seq
FROM silver_ticks GROUP BY market_id"""

GOLD_SIGNIFICANT_MOVES_SQL = _with(*_TICKS, MOVES_CTE) + "\nSELECT * FROM moves ORDER BY event_time"

TICK_WINDOWS_SQL = _with(*_TICKS, TICK_WINDOWS_CTE) + "\nSELECT * FROM tick_windows"

OBSERVATION_WINDOWS_SQL = _with(*_OBS, OBSERVATION_WINDOWS_CTE) + "\nSELECT * FROM observation_windows"

SERVING_WEATHER_WINDOWS_SQL = _with(*_OBS, SERVING_WINDOWS_CTE) + "\nSELECT * FROM serving_windows"

GOLD_MARKET_WEATHER_SIGNALS_SQL = _with(*_TICKS, *_OBS) + f"""
, t AS (
  SELECT {_floor_window('event_time')} AS window_ts, market_id,
         {_exact_mean('yes_price', 4)} AS avg_yes_price, count(*) AS tick_count
  FROM silver_ticks GROUP BY ALL
), w AS (
  SELECT {_floor_window('event_time')} AS window_ts, location_id,
         {_exact_mean('windSpeed', 2)} AS avg_wind_speed, {_exact_mean('pressureSeaLevel', 2)} AS avg_pressure,
         {_exact_mean('humidity', 1)} AS avg_humidity, {_exact_mean('precipitationProbability', 1)} AS avg_precip_prob
  FROM silver_obs WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT t.window_ts, t.market_id, t.avg_yes_price, t.tick_count, w.location_id, w.avg_wind_speed,
       w.avg_pressure, w.avg_humidity, w.avg_precip_prob
FROM t JOIN w USING (window_ts) ORDER BY window_ts, location_id"""

_NEAREST = f"""
, tn AS (
  SELECT {_nearest_window('event_time')} AS window_ts, market_id, avg(yes_price) AS avg_yes_price,
         avg(price_change_pct) AS avg_price_change_pct, count(*) AS tick_count
  FROM silver_ticks GROUP BY ALL
), wn AS (
  SELECT {_nearest_window('event_time')} AS window_ts, location_id, avg(windSpeed) AS avg_wind_speed,
         avg(pressureSeaLevel) AS avg_pressure, avg(humidity) AS avg_humidity,
         avg(precipitationProbability) AS avg_precip_prob
  FROM silver_obs WHERE event_time IS NOT NULL GROUP BY ALL
)"""

TICK_WINDOWS_NEAREST_SQL = _with(*_TICKS, *_OBS) + _NEAREST + "\nSELECT * FROM tn"

OBSERVATION_WINDOWS_NEAREST_SQL = _with(*_TICKS, *_OBS) + _NEAREST + "\nSELECT * FROM wn"

MART_LEAD_LAG_SQL = _with(*_TICKS, *_OBS) + _NEAREST + """
SELECT tn.window_ts, timezone('UTC', to_timestamp(tn.window_ts)) AS window_start, tn.market_id,
       tn.avg_yes_price, tn.avg_price_change_pct, tn.tick_count, wn.location_id, wn.avg_wind_speed,
       wn.avg_pressure, wn.avg_humidity, wn.avg_precip_prob
FROM tn JOIN wn USING (window_ts) ORDER BY window_ts, location_id"""

MART_SIGNAL_ACCURACY_SQL = _with(*_TICKS) + f"""
, m AS (SELECT *, abs(price_change_pct) AS a FROM silver_ticks WHERE abs(price_change_pct) > 5)
SELECT market_id, price_direction, count(*) AS move_count, {_exact_mean('a', 2)} AS avg_abs_change_pct,
       round(max(a), 2) AS max_abs_change_pct, round(min(yes_price), 4) AS min_price_observed,
       round(max(yes_price), 4) AS max_price_observed
FROM m GROUP BY ALL ORDER BY move_count DESC"""

DAILY_MOVE_SUMMARY_SQL = _with(*_TICKS, MOVES_CTE) + """
SELECT market_id, CAST(timezone('UTC', event_time::TIMESTAMPTZ) AS DATE) AS day, price_direction,
       count(*) AS move_count, max(abs_change_pct) AS max_abs_change_pct,
       arg_max(yes_price, (event_time, yes_price)) AS last_price
FROM moves GROUP BY ALL"""

DAILY_PRICE_VOLATILITY_SQL = _with(*_TICKS) + """
SELECT market_id, CAST(event_time AS DATE) AS day, count(*) AS changes,
       stddev_samp(price_change_pct) AS stddev_change_pct, max(abs(price_change_pct)) AS max_abs_change_pct,
       min(yes_price) AS min_price, max(yes_price) AS max_price
FROM silver_ticks GROUP BY ALL"""

MOVE_REPORT_SQL = _with(*_TICKS, MOVES_CTE) + """
SELECT market_id, day, price_direction, count(*) AS moves, count(DISTINCT m) AS markets, count(DISTINCT d) AS days,
       quantile_disc(abs_change_pct, 0.5) AS median_change_pct, max(abs_change_pct) AS max_change_pct
FROM (SELECT *, market_id AS m, CAST(event_time AS DATE) AS day, CAST(event_time AS DATE) AS d FROM moves)
GROUP BY CUBE (market_id, day, price_direction) HAVING count(*) > 0"""

MOVE_SURPRISE_SQL = _with(*_TICKS) + """
SELECT seq, market_id, event_time, price_change, changes_before, usual_change,
       CASE WHEN usual_change > 0 THEN abs(price_change) / usual_change END AS surprise
FROM (
  SELECT *, count(*) OVER day_before AS changes_before, avg(abs(price_change)) OVER day_before AS usual_change
  FROM (SELECT *, epoch_us(event_time) AS us FROM silver_ticks)
  WINDOW day_before AS (PARTITION BY market_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
)"""

TIME_WEIGHTED_PRICES_SQL = _with(*_TICKS) + """,
instants AS (
  SELECT market_id, epoch_us(event_time) AS since, arg_max(yes_price, seq) AS price, count(*) AS n
  FROM silver_ticks GROUP BY ALL
),
standing AS (
  SELECT *, since // 1800000000 AS first_window,
         least(since + 86400000000,
               coalesce(lead(since) OVER (PARTITION BY market_id ORDER BY since), (since // 1800000000 + 1) * 1800000000)) AS until
  FROM instants
),
parts AS (
  SELECT *, least(until, (w + 1) * 1800000000) - greatest(since, w * 1800000000) AS us
  FROM (SELECT *, unnest(range(first_window, (until - 1) // 1800000000 + 1)) AS w FROM standing)
)
SELECT w * 1800 AS window_ts, market_id, sum(price * us) / sum(us) AS avg_price, sum(us) / 1e6 AS standing_seconds,
       sum(CASE WHEN w = first_window THEN n ELSE 0 END) AS tick_count
FROM parts GROUP BY ALL"""

WIND_SEVERITY_DAILY_COUNTS_SQL = _with(*_OBS) + """
SELECT location_id, CAST(event_time AS DATE) AS day, wind_severity, count(*) AS observations,
       max(windSpeed) AS max_wind
FROM silver_obs WHERE event_time IS NOT NULL GROUP BY ALL"""

PRICE_PRESSURE_PAIRS_SQL = _with(*_TICKS, *_OBS, TICK_WINDOWS_CTE, SERVING_WINDOWS_CTE, PAIRS_CTE) + """
SELECT market_id, location_id, window_ts, timezone('UTC', to_timestamp(window_ts)) AS window_time,
       avg_yes_price, avg_pressure
FROM pairs"""

PRICE_PRESSURE_CORRELATION_SQL = _with(*_TICKS, *_OBS, TICK_WINDOWS_CTE, SERVING_WINDOWS_CTE, PAIRS_CTE) + """
SELECT market_id, location_id, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(avg_yes_price) > 0 AND var_pop(avg_pressure) > 0
            THEN corr(avg_yes_price, avg_pressure) END AS r
FROM pairs GROUP BY ALL"""

PRICE_PRESSURE_FIT_SQL = _with(*_TICKS, *_OBS, TICK_WINDOWS_CTE, SERVING_WINDOWS_CTE, PAIRS_CTE) + """
SELECT market_id, location_id, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(avg_pressure) > 0
            THEN regr_slope(avg_yes_price, avg_pressure) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(avg_pressure) > 0
            THEN regr_intercept(avg_yes_price, avg_pressure) END AS intercept
FROM pairs GROUP BY ALL"""

SERIES_TIME_RANGE_SQL = _with(*_TICKS, TICK_WINDOWS_CTE) + """
SELECT market_id, timezone('UTC', to_timestamp(min(window_ts))) AS first_window,
       timezone('UTC', to_timestamp(max(window_ts))) AS last_window, count(*) AS window_count
FROM tick_windows WHERE avg_yes_price IS NOT NULL GROUP BY market_id"""

LATEST_WINDOW_CHANGE_SQL = _with(*_TICKS, *_OBS, TICK_WINDOWS_CTE, SERVING_WINDOWS_CTE) + """
, s AS (
  SELECT 'price' AS series, market_id AS series_key, window_ts, avg_yes_price AS v
  FROM tick_windows WHERE avg_yes_price IS NOT NULL
  UNION ALL
  SELECT 'pressure', location_id, window_ts, avg_pressure
  FROM serving_windows WHERE avg_pressure IS NOT NULL AND location_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY series, series_key ORDER BY window_ts DESC) AS k FROM s
)
SELECT series, series_key, max(window_ts) FILTER (WHERE k = 1) AS latest_window_ts,
       max(v) FILTER (WHERE k = 1) AS latest, max(v) FILTER (WHERE k = 2) AS previous,
       max(v) FILTER (WHERE k = 1) - max(v) FILTER (WHERE k = 2) AS delta
FROM r WHERE k <= 2 GROUP BY series, series_key"""

FEED_GAP_DETECTION_SQL = _with(*_TICKS, *_OBS, TICK_WINDOWS_CTE, OBSERVATION_WINDOWS_CTE) + """
, s AS (
  SELECT 'market' AS kind, market_id AS series_key, window_ts FROM tick_windows
  UNION ALL
  SELECT 'location', location_id, window_ts FROM observation_windows WHERE location_id IS NOT NULL
), g AS (
  SELECT kind, series_key, window_ts,
         lag(window_ts) OVER (PARTITION BY kind, series_key ORDER BY window_ts) AS prev
  FROM s
)
SELECT kind, series_key, timezone('UTC', to_timestamp(prev + 1800)) AS gap_start,
       timezone('UTC', to_timestamp(window_ts)) AS gap_end,
       CAST((window_ts - prev) / 1800 - 1 AS BIGINT) AS missing_windows
FROM g WHERE window_ts - prev > 1800"""

MOVES_WITH_WINDOW_WEATHER_SQL = _with(*_TICKS, *_OBS, MOVES_CTE, OBSERVATION_WINDOWS_CTE) + f"""
SELECT m.event_time, m.market_id, m.price_change_pct, m.price_direction, w.window_ts, w.location_id,
       w.avg_wind_speed, w.avg_pressure, w.avg_humidity, w.avg_precip_prob
FROM moves m JOIN observation_windows w ON w.window_ts = {_floor_window('m.event_time')}"""

SEVERITY_WINDOW_PRICES_SQL = _with(*_TICKS, *_OBS, TICK_WINDOWS_CTE, OBSERVATION_WINDOWS_CTE) + """
SELECT t.market_id, w.location_id,
       CASE WHEN w.avg_wind_speed >= 33 THEN 'HURRICANE' WHEN w.avg_wind_speed >= 17 THEN 'GALE'
            WHEN w.avg_wind_speed >= 7 THEN 'MODERATE' ELSE 'CALM' END AS window_severity,
       count(*) AS windows, avg(t.avg_yes_price) AS mean_price, avg(w.avg_pressure) AS mean_pressure
FROM tick_windows t JOIN observation_windows w USING (window_ts) GROUP BY ALL"""

DAILY_COVERAGE_SQL = _with(BRONZE_TICKS_CTE, LIVE_OBSERVATIONS_CTE, BACKFILL_OBSERVATIONS_CTE) + """
, s AS (
  SELECT 'market' AS kind, market_id AS series_key, event_time FROM bronze_ticks
  WHERE market_id IS NOT NULL AND event_time IS NOT NULL AND yes_price IS NOT NULL
  UNION ALL
  SELECT 'location', location_id, event_time
  FROM (SELECT * FROM live_obs UNION ALL SELECT * FROM backfill_obs)
  WHERE location_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT kind, series_key, CAST(event_time AS DATE) AS day, count(*) AS rows,
       count(DISTINCT event_time) AS distinct_times
FROM s GROUP BY ALL"""

BACKFILL_LIVE_OVERLAP_SQL = _with(LIVE_OBSERVATIONS_CTE, BACKFILL_OBSERVATIONS_CTE) + """
, l AS (SELECT location_id, date_trunc('hour', event_time) AS hour_start, count(*) AS live_rows
        FROM live_obs WHERE location_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
b AS (SELECT location_id, date_trunc('hour', event_time) AS hour_start, count(*) AS backfill_rows
      FROM backfill_obs WHERE location_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT location_id, hour_start, live_rows, backfill_rows FROM l JOIN b USING (location_id, hour_start)"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'price' AS topic, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS copies, timezone('UTC', min(broker_time)) AS first_broker_time,
       timezone('UTC', max(broker_time)) AS last_broker_time
FROM price_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
UNION ALL
SELECT 'weather', min(kafka_offset), max(kafka_offset), count(*), timezone('UTC', min(broker_time)),
       timezone('UTC', max(broker_time))
FROM weather_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = _with(BRONZE_TICKS_CTE, LIVE_OBSERVATIONS_CTE) + """
, s AS (
  SELECT 'price' AS topic, p.kafka_offset, b.event_time, timezone('UTC', p.broker_time) AS broker_time
  FROM price_messages p JOIN bronze_ticks b ON b.seq = p.kafka_offset
  UNION ALL
  SELECT 'weather', w.kafka_offset, o.event_time, timezone('UTC', w.broker_time)
  FROM weather_messages w JOIN live_obs o ON o.seq = w.kafka_offset
)
SELECT topic, kafka_offset, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM s WHERE event_time IS NOT NULL AND (epoch_us(broker_time) - epoch_us(event_time)) > 600000000"""

QUARANTINE_BAD_MESSAGES_SQL = _with(BRONZE_TICKS_CTE, LIVE_OBSERVATIONS_CTE) + f"""
, p AS (
  SELECT kafka_offset, {_object('TRY(decode(value))')} AS j FROM price_messages
), w AS (
  SELECT kafka_offset, {_object('TRY(decode(value))')} AS j FROM weather_messages
)
SELECT 'price' AS topic, p.kafka_offset,
       CASE WHEN p.j IS NULL THEN 'unparseable' WHEN b.market_id IS NULL THEN 'no_key'
            WHEN b.event_time IS NULL THEN 'no_time' WHEN b.yes_price IS NULL THEN 'no_price' END AS reason
FROM p JOIN bronze_ticks b ON b.seq = p.kafka_offset
WHERE p.j IS NULL OR b.market_id IS NULL OR b.event_time IS NULL OR b.yes_price IS NULL
UNION ALL
SELECT 'weather', w.kafka_offset,
       CASE WHEN w.j IS NULL THEN 'unparseable' WHEN o.location_id IS NULL THEN 'no_key'
            WHEN o.event_time IS NULL THEN 'no_time' END
FROM w JOIN live_obs o ON o.seq = w.kafka_offset
WHERE w.j IS NULL OR o.location_id IS NULL OR o.event_time IS NULL"""

NORMALIZE_QUOTE_RESPONSES_SQL = """
WITH q AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM quote_responses
), c AS (
  SELECT *, CASE WHEN json_exists(j, '$.mid_price') THEN json_extract(j, '$.mid_price')
                 WHEN json_exists(j, '$.mid') THEN json_extract(j, '$.mid') END AS v
  FROM q
), p AS (
  SELECT *, CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(v AS DOUBLE)
                 WHEN json_type(v) = 'VARCHAR'
                      AND regexp_matches(json_extract_string(v, '$'),
                                         '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                 THEN TRY_CAST(trim(json_extract_string(v, '$')) AS DOUBLE) END AS yes_price
  FROM c
)
SELECT response_id, ts, market_id, token_id, yes_price FROM p
WHERE status BETWEEN 200 AND 399 AND yes_price IS NOT NULL"""

FIELD_NULL_PROFILE_SQL = _with(BRONZE_TICKS_CTE, LIVE_OBSERVATIONS_CTE) + """
, pt AS (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(ts) AS ts, count(*) - count(market_id) AS market_id,
                  count(*) - count(token_id) AS token_id, count(*) - count(yes_price) AS yes_price,
                  count(*) - count(event_time) AS event_time FROM bronze_ticks)
  ON ts, market_id, token_id, yes_price, event_time INTO NAME field VALUE nulls
), wt AS (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(ts) AS ts, count(*) - count(location_id) AS location_id,
                  count(*) - count(forecast_time) AS forecast_time, count(*) - count(windSpeed) AS windSpeed,
                  count(*) - count(windGust) AS windGust, count(*) - count(windDirection) AS windDirection,
                  count(*) - count(pressureSeaLevel) AS pressureSeaLevel, count(*) - count(humidity) AS humidity,
                  count(*) - count(precipitationProbability) AS precipitationProbability,
                  count(*) - count(temperature) AS temperature, count(*) - count(weatherCode) AS weatherCode,
                  count(*) - count(event_time) AS event_time FROM live_obs)
  ON ts, location_id, forecast_time, windSpeed, windGust, windDirection, pressureSeaLevel, humidity,
     precipitationProbability, temperature, weatherCode, event_time INTO NAME field VALUE nulls
)
SELECT 'price' AS topic, field, rows, nulls, nulls / rows AS null_share FROM pt
UNION ALL
SELECT 'weather', field, rows, nulls, nulls / rows FROM wt"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "bronze_observations": BRONZE_OBSERVATIONS_SQL,
    "silver_price_changes": SILVER_PRICE_CHANGES_SQL,
    "silver_observations": SILVER_OBSERVATIONS_SQL,
    "latest_price_per_market": LATEST_PRICE_PER_MARKET_SQL,
    "gold_significant_moves": GOLD_SIGNIFICANT_MOVES_SQL,
    "tick_windows": TICK_WINDOWS_SQL,
    "observation_windows": OBSERVATION_WINDOWS_SQL,
    "serving_weather_windows": SERVING_WEATHER_WINDOWS_SQL,
    "gold_market_weather_signals": GOLD_MARKET_WEATHER_SIGNALS_SQL,
    "tick_windows_nearest": TICK_WINDOWS_NEAREST_SQL,
    "observation_windows_nearest": OBSERVATION_WINDOWS_NEAREST_SQL,
    "mart_lead_lag": MART_LEAD_LAG_SQL,
    "mart_signal_accuracy": MART_SIGNAL_ACCURACY_SQL,
    "daily_move_summary": DAILY_MOVE_SUMMARY_SQL,
    "move_report": MOVE_REPORT_SQL,
    "move_surprise": MOVE_SURPRISE_SQL,
    "time_weighted_prices": TIME_WEIGHTED_PRICES_SQL,
    "wind_severity_daily_counts": WIND_SEVERITY_DAILY_COUNTS_SQL,
    "daily_price_volatility": DAILY_PRICE_VOLATILITY_SQL,
    "moves_with_window_weather": MOVES_WITH_WINDOW_WEATHER_SQL,
    "severity_window_prices": SEVERITY_WINDOW_PRICES_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "normalize_quote_responses": NORMALIZE_QUOTE_RESPONSES_SQL,
}
