"""Salvage, retraction and erasure on made-up uploads, each against its definition."""

from __future__ import annotations

import datetime as dt
import json
import random

from builders import T0, bodies_frame, element
from motionkit import jobs
from motionkit.functions.json_text import outer_objects
from motionkit.plans.repair import repaired_bodies

IMEI, OTHER = 350000000000001, 350000000000002


def test_outer_objects_ignores_braces_in_strings():
    assert outer_objects('[{"a":{"b":1}} , {"c":"}{\\"}"},{"d":') == ['{"a":{"b":1}}', '{"c":"}{\\"}"}']
    assert outer_objects('}{"a":1}"{"') == ['{"a":1}']
    assert outer_objects('[{"a":"{}') == outer_objects("") == outer_objects(None) == []


def test_only_rejected_bodies_are_repaired_without_a_join(spark):
    bodies = bodies_frame(spark, [("whole", [element(1)]), ("cut", '[{"x":1},{"x":'), ("none", '[{"x":'), ("empty", "[]")])
    repaired = repaired_bodies(bodies)
    assert repaired.columns == bodies.columns
    assert [(r.upload_id, r.body) for r in repaired.collect()] == [("cut", '[{"x":1}]')]
    assert "Join" not in repaired._jdf.queryExecution().toString()


def test_erased_device_is_in_no_table(spark, tmp_path):
    mixed = [element(1, imei=IMEI), element(2, imei=OTHER, note={"a": [1.50, "}"]}), element(3, imei=IMEI), element(4, imei=OTHER)]
    rows = [(f"in/{IMEI}-1.json", mixed), (f"in/{IMEI}-2.json", mixed[:1]), (f"in/{IMEI}-3.json", "[]"), (f"in/{OTHER}-1.json", mixed[1:2]),
            (f"in/{OTHER}-2.json", f'[{{"imei":{IMEI}'), (f"in/{OTHER}-3.json", f'[{{"imei":{IMEI}0'), (f"in/{OTHER}-4.json", "[]")]
    folder = str(tmp_path / "data")
    bodies_frame(spark, rows).write.parquet(f"{folder}/upload_bodies.parquet")
    samples = spark.createDataFrame([(IMEI, 1), (IMEI, 2), (OTHER, 1)], "imei long, timestamp long")
    samples.write.parquet(f"{folder}/sample_store.parquet")
    samples.write.parquet(f"{folder}/feature_store.parquet")
    spark.createDataFrame([(f"exports/axis/{IMEI}/a.csv", 1), (f"exports/axis/{IMEI}7/a.csv", 1)], "path string, line_no int").write.parquet(
        f"{folder}/csv_exports.parquet")
    report = jobs.erase_device(spark, folder, str(tmp_path / "clean"))
    assert sorted(map(tuple, report.collect())) == [("csv_exports", 2, 1, 0), ("feature_store", 3, 2, 0), ("sample_store", 3, 2, 0),
                                                    ("upload_bodies", 7, 3, 1)]
    kept = {r.upload_id: r for r in spark.read.parquet(str(tmp_path / "clean/upload_bodies.parquet")).collect()}
    renamed = [i for i in kept if "erased" in i]
    assert len(kept) == 4 and len(renamed) == 1 and str(IMEI) not in renamed[0]
    assert kept[renamed[0]].body == f"[{json.dumps(mixed[1])},{json.dumps(mixed[3])}]"
    assert kept[renamed[0]].received_at == T0.replace(tzinfo=None) or kept[renamed[0]].received_at.tzinfo == dt.timezone.utc
    again = jobs.erasure.erase_device(*(spark.read.parquet(str(tmp_path / f"clean/{t}.parquet")) for t in (
        "sample_store", "feature_store", "upload_bodies", "csv_exports")), IMEI, str(tmp_path / "again"))
    assert all(r.rows_removed == r.rows_altered == 0 for r in again.collect())
