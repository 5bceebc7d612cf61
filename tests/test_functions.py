"""Tests for distance, date/time and payload parsing column expressions."""

import datetime as dt
import json
import math

import pytest
from skirmish.functions import clock, geo
from skirmish.game.curation import decode_positions
from tests.support import (
    SATURDAY_MS,
    make_df,
    epoch_ms_to_datetime,
    great_circle_distance_m,
    collect_rows,
)

COORDINATE_PAIRS_SCHEMA = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"


def test_haversine_matches_reference_distance(spark):
    cases = [
        (48.8566, 2.3522, 48.8570, 2.3522),
        (0.0, 179.9999, 0.0, -179.9999),
        (89.9999, 0.0, 89.9999, 180.0),
        (10.0, 20.0, -10.0, -160.0),
        (91.0, 181.0, 89.0, 1.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    distances = collect_rows(
        make_df(spark, COORDINATE_PAIRS_SCHEMA, cases).select(geo.haversine_m(*"abcd"))
    )
    assert [distance for (distance,) in distances] == pytest.approx(
        [great_circle_distance_m(*case) for case in cases], 1e-7, 1e-6
    )


def test_haversine_returns_null_or_nan_for_invalid_coordinates(spark):
    cases = [
        (None, 0.0, 0.0, 0.0),
        (0.0, math.nan, 0.0, 0.0),
        (0.0, 0.0, math.inf, 0.0),
    ]
    (null_result,), (nan_result,), (inf_result,) = collect_rows(
        make_df(spark, COORDINATE_PAIRS_SCHEMA, cases).select(geo.haversine_m(*"abcd"))
    )
    assert null_result is None
    assert math.isnan(nan_result) and math.isnan(inf_result)


@pytest.mark.parametrize("ts", [SATURDAY_MS, SATURDAY_MS - 1, 0, -1, 2**31 * 1000 + 7])
def test_date_functions_use_utc_across_midnight_and_epoch(spark, ts):
    date_col = clock.utc_date("ts")
    columns = (
        date_col,
        clock.utc_hour("ts"),
        clock.is_weekend(date_col),
        clock.week_start(date_col),
    )
    event_time = epoch_ms_to_datetime(ts)
    monday = event_time.date() - dt.timedelta(days=event_time.weekday())
    assert collect_rows(make_df(spark, "ts LONG", [(ts,)]).select(*columns)) == [
        (event_time.date(), event_time.hour, event_time.weekday() >= 5, monday)
    ]


def test_truncated_payload_decodes_to_all_nulls(spark):
    # Synthetic payload with deliberately invalid fields.
    payload = '{"latitude":"x","ts":1,"firmware":{"v":[1,true]},"deviceId":7,"longitude":-2.5e1,"faction":"r\\u00e9d"}'
    truncated_df = make_df(
        spark,
        "msg_value STRING",
        [(payload[:length],) for length in range(len(payload))],
    )
    assert set(collect_rows(decode_positions(truncated_df))) == {(None,) * 6}


def test_decode_nulls_malformed_fields_and_keeps_valid_fields(spark):
    all_nulls = (None, None, None, None)
    # Synthetic malformed payloads.
    expected = {
        None: all_nulls,
        "": all_nulls,
        "not json": all_nulls,
        '{"ts":1,"deviceId":"a"': all_nulls,
        '{"ts":1,"deviceId":"a","faction":"re': all_nulls,
        '{"ts":1,"deviceId":"a","latitude":"x","faction":': all_nulls,
        '[{"ts":1,"deviceId":"a"}]': all_nulls,
        '{"ts":"1","deviceId":"a"}': (None, "a", None, None),
        '{"ts":1.5,"deviceId":"a"}': (None, "a", None, None),
        '{"ts":9223372036854775808,"deviceId":"a"}': (None, "a", None, None),
        '{"ts":1,"deviceid":"a"}': (1, None, None, None),
        '{"ts":1,"deviceId":7,"latitude":3}': (1, "7", 3.0, None),
        '{"ts":1,"deviceId":" a","latitude":"no fix","faction":""}': (
            1,
            " a",
            None,
            "",
        ),
        '{"ts":1,"deviceId":"a","latitude":"NaN","extra":{"ts":2}}': (
            1,
            "a",
            None,
            None,
        ),
    }
    decoded_df = decode_positions(
        make_df(spark, "msg_value BINARY", [(payload,) for payload in expected])
    )
    assert (
        dict(
            zip(
                expected,
                collect_rows(decoded_df.drop("longitude", "status")),
                strict=True,
            )
        )
        == expected
    )
