"""Uploads that phones can send and that must not harm others. All bodies are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from motionkit import jobs
from motionkit.plans.training import load_or_train
from motionkit.plans.upload_features import upload_features
from motionkit.ml.registry import ModelStore
from motionkit.sources.uploads import parse_uploads, read_uploads, stream_upload_files, validate_uploads

RECEIVED = dt.datetime(2026, 9, 1)


def bodies(spark, *texts):
    rows = [(f"u{i}", "data", RECEIVED, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "upload_id string, endpoint string, received_at timestamp, body string")


@pytest.mark.parametrize("body, status", [
    ('[{"meta":{"x":"abc"},"x":1.5}]', "ok"),
    ('[{"a":{"x":1},"x":"bad"}]', "rejected"),
    ('[{"a":[{"b":{"x":true}}],"x":2}]', "ok"),
    ('[{"x":{"y":1}}]', "rejected"),
    ('[{"x":1}] [{"x":2}]', "rejected"),
    ('[{"x":1}],[{"x":2}]', "rejected"),
    ('[{"x":1}],"w":[{"x":2}]', "rejected"),
    (" [ ] ", "empty"),
    ('[{"note":1,"note":2,"x":1}]', "ok"),
    ('[{"a":[[[[[[[[{"imei":"a"}]]]]]]]],"imei":5}]', "ok"),
    ('[{"a, x: STRING":"b","x":2}]', "ok"),
    ('[{"x":1}]]', "rejected"),
    ('[{"x":1}],', "rejected"),
    ('[{"x":NaN}]', "rejected"),
    ("[{'x':1}]", "rejected"),
    ('[{"imei":99999999999999999999}]', "rejected"),
    ('[{"age":3000000000}]', "rejected"),
    ('[{"x":1},null]', "rejected"),
    ("null", "rejected"),
    ("", "rejected"),
])
def test_status(spark, body, status):
    assert [r.status for r in validate_uploads(bodies(spark, body)).collect()] == [status]


def test_fields_that_are_not_decoded_are_judged(spark):
    some = bodies(spark, '[{"x":1.5,"age":30}]', '[{"x":1.5,"age":"old"}]', '[{"x":1.5,"age":3000000000}]', '[{"x":1.5,"age":null}]')
    found = parse_uploads(some, ["timestamp", "x"]).orderBy("upload_id").collect()
    assert [r.status for r in found] == ["ok", "rejected", "rejected", "ok"]
    assert [r.samples and [s.asDict() for s in r.samples] for r in found] == [
        [{"timestamp": 0, "x": 1.5}], None, None, [{"timestamp": 0, "x": 1.5}]]


def test_judging_bodies_needs_no_exchange(spark, tmp_path):
    bodies(spark, "[]").write.parquet(str(tmp_path / "upload_bodies.parquet"))
    plan = jobs.validate_uploads(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_extreme_values_leave_all_uploads_with_features(spark):
    def samples(x, *times):
        return "[" + ",".join(f'{{"imei":1,"timestamp":{t},"x":{x},"y":1,"z":1}}' for t in times) + "]"

    usual = [i * 100 for i in range(100)]
    found = upload_features(parse_uploads(bodies(
        spark, samples(1, *usual), samples("1e20", *usual), samples(1, -(2**63), *usual, 2**63 - 1)))).collect()
    assert {r.upload_id for r in found} == {"u0", "u1", "u2"}


def test_axis_values_beyond_a_float_are_stored_as_the_largest_float(spark):
    row = read_uploads(bodies(spark, '[{"x":1e39,"y":-1e400,"z":0.5}]')).first()
    assert (row.x, row.y, row.z) == (3.4028234663852886e38, -3.4028234663852886e38, 0.5)


def test_readers_list_what_they_set_aside_once(spark, tmp_path):
    bodies(spark, "[]", "[{", '[{"imei":1,"timestamp":5,"x":1}]').write.parquet(str(tmp_path / "upload_bodies.parquet"))
    lines = [("exports/axis/a", i, line) for i, line in enumerate(["1,2,3", "x,y,z", " ", "1;2;3"])]
    spark.createDataFrame(lines, "path string, line_no int, line string").write.parquet(str(tmp_path / "csv_exports.parquet"))
    rejected, unparsed = str(tmp_path / "rejected"), str(tmp_path / "unparsed")
    for _ in range(2):
        assert jobs.read_uploads(spark, str(tmp_path), rejected).count() == 1
        assert jobs.read_samples_csv(spark, str(tmp_path), unparsed).count() == 1
    assert [(r.upload_id, r.status) for r in spark.read.parquet(rejected).collect()] == [("u1", "rejected")]
    assert sorted(r.line for r in spark.read.parquet(unparsed).collect()) == ["1;2;3", "x,y,z"]


def test_a_file_that_arrives_weeks_late_is_read(spark, tmp_path):
    landing = tmp_path / "incoming" / "data"
    landing.mkdir(parents=True)

    def run():
        stream = stream_upload_files(spark, str(tmp_path / "incoming")).writeStream.format("parquet")
        stream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(
            str(tmp_path / "out")).awaitTermination()

    (landing / "new.json").write_text("[]")
    run()
    late = landing / "late.json"
    late.write_text("[ ]")
    weeks_ago = os.path.getmtime(landing / "new.json") - 30 * 86400
    os.utime(late, (weeks_ago, weeks_ago))
    run()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_each_algorithm_is_trained_then_loaded(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    samples, features = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sample_store", "feature_store"))
    store = ModelStore(spark, str(tmp_path / "models"))
    for algorithm in ("random_forest", "decision_tree"):
        first, fitted = load_or_train(algorithm, samples, features, store)
        second, loaded = load_or_train(algorithm, samples, features, store)
        assert (first, second) == ("trained", "loaded")
        assert fitted.toDebugString.split("\n")[1:] == loaded.toDebugString.split("\n")[1:]
