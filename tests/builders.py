"""Small made-up inputs for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from motionkit.schemas import SAMPLE_SCHEMA

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def samples_frame(spark, rows):
    """rows: (imei, activity, timestamp, x, y, z); profile columns are 0."""
    full = [(i, 0, 0, 0, 0, a, t, float(x), float(y), float(z)) for i, a, t, x, y, z in rows]
    return spark.createDataFrame(full, SAMPLE_SCHEMA)


def element(t, x=0.0, y=0.0, z=0.0, imei=350000000000001, activity=1, **extra):
    out = {"imei": imei, "height": 170, "weight": 70, "age": 30, "gender": 1, "timestamp": t,
           "x": x, "y": y, "z": z, "activity": activity}
    out.update(extra)
    return out


def bodies_frame(spark, bodies, endpoint="data"):
    """bodies: list of (upload_id, body) where body is a list (JSON-encoded here) or a raw string."""
    rows = []
    for i, (upload_id, body) in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((upload_id, endpoint, T0 + dt.timedelta(seconds=i), text))
    return spark.createDataFrame(rows, "upload_id string, endpoint string, received_at timestamp, body string")
