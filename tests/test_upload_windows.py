"""Upload windows, stamps and identity on hand-made uploads."""

from __future__ import annotations

from builders import bodies_frame, element
from motionkit.operators.windows import upload_windows
from motionkit.plans.upload_features import upload_features
from motionkit.sources.uploads import parse_uploads, read_uploads, validate_uploads


def _windows(spark, times):
    bodies = bodies_frame(spark, [("u", [element(t) for t in times])])
    return [r["window_start"] for r in upload_windows(parse_uploads(bodies)).orderBy("window_start").collect()]


def test_tail_rule_keeps_windows_starting_before_last_minus_2500(spark):
    assert _windows(spark, [0, 2500]) == []
    assert _windows(spark, [0, 2501]) == [0]
    assert _windows(spark, [0, 5000, 7500]) == [0]
    assert _windows(spark, [0, 5000, 7501]) == [0, 5000]


def test_stamps_advance_per_emitted_window(spark):
    bodies = bodies_frame(spark, [("u", [element(t) for t in (0, 100, 10000, 13000)])])
    rows = upload_features(parse_uploads(bodies)).orderBy("window_start").collect()
    assert [r["window_start"] for r in rows] == [0, 10000]
    assert [(r["timestamp_start"], r["timestamp_stop"]) for r in rows] == [(0, 5000), (5000, 10000)]


def test_stamps_start_at_first_element_not_smallest_time(spark):
    bodies = bodies_frame(spark, [("u", [element(t) for t in (300, 0, 4000)])])
    rows = upload_features(parse_uploads(bodies)).collect()
    assert [(r["window_start"], r["timestamp_start"], r["timestamp_stop"]) for r in rows] == [(0, 300, 5300)]


def test_mixed_upload_is_pooled_under_the_first_element(spark):
    elements = [element(0, imei=350000000000001, activity=2), element(100, imei=350000000000002, activity=0),
                element(6000, imei=350000000000002, activity=0), element(9000, imei=350000000000002, activity=0)]
    rows = upload_features(parse_uploads(bodies_frame(spark, [("u", elements)]))).orderBy("window_start").collect()
    assert len(rows) == 2
    assert {(r["imei"], r["activity"]) for r in rows} == {(350000000000001, 2)}


# Made-up bodies for the validation rules; none is real device data.
def test_validation_statuses(spark):
    bodies = [
        ("ok", [element(1)]),
        ("no_activity", [{"imei": 5, "timestamp": 1, "x": 1.5, "y": 2, "z": 3}]),
        ("empty", "[]"),
        ("empty_spaced", " [ ] \n"),
        ("string_imei", '[{"imei":"a","timestamp":1}]'),
        ("nan_token", '[{"imei":1,"timestamp":1,"x":NaN}]'),
        ("cut_off", '[{"imei":1,"timestamp":1,"x":1.5'),
        ("not_object", "[1, 2]"),
        ("null_element", '[{"imei":1}, null]'),
        ("object_body", '{"imei":1}'),
        ("fraction_imei", '[{"imei":1.5}]'),
        ("wide_height", '[{"imei":1,"height":3000000000}]'),
        ("extra_field", '[{"imei":1,"timestamp":2,"accuracy":3.5,"IMEI":"x"}]'),
        ("nulls", '[{"imei":1,"timestamp":2,"x":null,"activity":null}]'),
        ("pretty", '[\n  {\n    "imei": 1,\n    "timestamp": 2\n  }\n]\n'),
    ]
    status = {r["upload_id"]: (r["status"], r["n_samples"])
              for r in validate_uploads(bodies_frame(spark, bodies)).collect()}
    assert status == {
        "ok": ("ok", 1), "no_activity": ("ok", 1), "empty": ("empty", 0), "empty_spaced": ("empty", 0),
        "string_imei": ("rejected", 0), "nan_token": ("rejected", 0), "cut_off": ("rejected", 0),
        "not_object": ("rejected", 0), "null_element": ("rejected", 0), "object_body": ("rejected", 0),
        "fraction_imei": ("rejected", 0), "wide_height": ("rejected", 0), "extra_field": ("ok", 1),
        "nulls": ("ok", 1), "pretty": ("ok", 1),
    }


def test_decoding_fills_absent_fields_with_zero_and_keeps_positions(spark):
    bodies = [("u", [{"imei": 350000000000000, "timestamp": 7, "x": 1.25}, {"timestamp": 3, "y": -2.5}])]
    rows = read_uploads(bodies_frame(spark, bodies)).orderBy("pos").collect()
    assert [(r["pos"], r["imei"], r["activity"], r["timestamp"], r["x"], r["y"]) for r in rows] == [
        (0, 350000000000000, 0, 7, 1.25, 0.0), (1, 0, 0, 3, 0.0, -2.5)]
