"""Stored endpoint responses: accepted records and rejection reasons."""

from __future__ import annotations

import json

from tidewire.operators import responses
from tidewire.schemas import FORECAST_RESPONSES, QUOTE_RESPONSES


def quotes(spark, cases):
    rows = [(i, "2030-06-01T00:00:00Z", "m", "1", status, body) for i, (status, body) in enumerate(cases)]
    return spark.createDataFrame(rows, QUOTE_RESPONSES)


def test_quote_price_choice(spark):
    cases = [
        (200, '{"mid": "0.2"}'),
        (200, '{"mid_price": "0.3", "mid": "0.2"}'),
        (200, '{"mid_price": null, "mid": "0.2"}'),
        (200, '{"mid_price": 0.25}'),
        (200, '{"mid_price": " 0.5 "}'),
        (200, '{"mid_price": "n/a"}'),
        (200, "{}"),
        (200, "not json"),
        (200, None),
        (429, '{"mid": "0.2"}'),
        (None, '{"mid": "0.2"}'),
        (503, "<html>"),
        (302, '{"mid_price": "1e-2"}'),
        (200, '{"mid_price": true}'),
        (200, '{"mid_price": "1e999"}'),
    ]
    df = quotes(spark, cases)
    accepted = {r.response_id: r.yes_price for r in responses.normalize_quotes(df).collect()}
    assert accepted == {0: 0.2, 1: 0.3, 3: 0.25, 4: 0.5, 12: 0.01}
    rejected = {
        r.response_id: r.reason for r in responses.reject_responses(df, spark.createDataFrame([], FORECAST_RESPONSES)).collect()
    }
    assert rejected == {
        2: "malformed",
        5: "malformed",
        6: "malformed",
        7: "malformed",
        8: "malformed",
        9: "rate_limited",
        10: "no_response",
        11: "http_error",
        13: "malformed",
        14: "malformed",
    }


def forecast_body(values, time="2030-06-01T00:00:00Z"):
    return json.dumps({"timelines": {"minutely": [{"time": time, "values": values}, {"time": "x", "values": {}}]}})


def test_forecast_first_entry(spark):
    full = {"windSpeed": 7, "windGust": 9.5, "windDirection": 120.0, "pressureSeaLevel": 1009.5,
            "humidity": 78, "precipitationProbability": 20, "temperature": 28.4, "weatherCode": 1001,
            "visibility": 16}
    no_gust = {k: v for k, v in full.items() if k != "windGust"}
    cases = [
        (200, forecast_body(full)),
        (200, forecast_body(no_gust)),
        (200, forecast_body({**full, "humidity": 72.5, "pressureSeaLevel": "1009.5"})),
        (200, json.dumps({"timelines": {"minutely": []}})),
        (200, json.dumps({"timelines": {"hourly": [{"time": "t", "values": full}]}})),
        (200, json.dumps({"data": None})),
        (200, '{"timelines": {"minutely": [{"time": "t", "val'),
        (429, json.dumps({"code": 429001})),
        (401, json.dumps({"code": 401001})),
        (200, json.dumps({"timelines": {"minutely": [{"values": full}]}})),
        (200, json.dumps({"timelines": {"minutely": [{"time": "t", "values": 3}]}})),
    ]
    rows = [(i, "2030-06-01T00:00:00Z", "miami", status, body) for i, (status, body) in enumerate(cases)]
    df = spark.createDataFrame(rows, FORECAST_RESPONSES)
    accepted = {r.response_id: r for r in responses.normalize_forecasts(df).collect()}
    assert set(accepted) == {0, 1, 2}
    assert accepted[0].windSpeed == 7.0 and accepted[0].humidity == 78 and accepted[0].forecast_time == "2030-06-01T00:00:00Z"
    assert accepted[1].windGust is None and accepted[1].windSpeed == 7.0
    assert accepted[2].humidity is None and accepted[2].pressureSeaLevel is None
    rejected = {
        r.response_id: r.reason for r in responses.reject_responses(spark.createDataFrame([], QUOTE_RESPONSES), df).collect()
    }
    assert rejected == {3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed",
                        7: "rate_limited", 8: "http_error", 9: "malformed", 10: "malformed"}


def test_every_response_lands_once(spark, odd_dir):
    from tidewire.plans import layers

    q = layers.quote_responses(spark, odd_dir)
    f = layers.forecast_responses(spark, odd_dir)
    rejected = responses.reject_responses(q, f)
    assert responses.normalize_quotes(q).count() + rejected.filter("source = 'quotes'").count() == q.count()
    assert responses.normalize_forecasts(f).count() + rejected.filter("source = 'forecasts'").count() == f.count()


def test_only_objects_count_as_forecast_entries(spark):
    entry = {"time": "2030-06-01T00:00:00Z", "values": {"windSpeed": 7}}
    entries = [
        entry,
        json.dumps(entry),
        {**entry, "values": json.dumps(entry["values"])},
        {"values": {}},
        {"time": None, "values": {}},
        {"time": 'a "quoted" time', "values": {"windSpeed": "NaN", "windGust": 1e308, "humidity": 7.5}},
    ]
    bodies = [json.dumps({"timelines": {"minutely": [e, 5]}}) for e in entries]
    bodies += [json.dumps({"timelines": {"minutely": x}}) for x in ([], json.dumps([entry]), entry)]
    bodies.append(bodies[0].replace("7", "1e999"))
    rows = [(i, "2030-06-01T00:00:00Z", "l", 200, b) for i, b in enumerate(bodies)]
    found = responses.normalize_forecasts(spark.createDataFrame(rows, FORECAST_RESPONSES)).collect()
    assert {r.response_id: (r.windSpeed, r.windGust, r.humidity) for r in found} == {
        0: (7.0, None, None), 4: (None, None, None), 5: (None, 1e308, None), 9: (None, None, None),
    }
