"""Upload bodies: validation, decoding and the file layout they are archived in.

An upload is one JSON array of sample objects, as a phone sends it. Bodies are
dirty: pretty-printed, out of time order, with omitted or null fields, unknown
extra fields, and a few invalid ones (a string where a number belongs, a bare
NaN token, text cut off). Each body is judged as a whole:

* ``ok``       a JSON array of objects whose known fields are absent, null or numbers
               of the right kind; it has at least one element
* ``empty``    a valid array without elements
* ``rejected`` anything else

``from_json`` decodes the known fields of every element, each as a VARIANT that keeps its
JSON type, so a type error cannot hide behind a null and other fields don't matter. Bodies
are judged where they lie, without a shuffle; an upload is one row until it is exploded.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.functions.checkpoints import reliable_checkpoint
from motionkit.schemas import (
    JSON_FLOAT_FIELDS,
    JSON_INT_FIELDS,
    JSON_LONG_FIELDS,
    SAMPLE_COLUMNS,
)

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_REJECTED = "rejected"

#: The known fields as variants. A body is read as the first element of a longer array, see :func:`_parsed`.
_KNOWN_FIELDS = "array<array<struct<{}>>>".format(", ".join(f"{c}: variant" for c in SAMPLE_COLUMNS))
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_INTEGER_TYPES = ("BIGINT", "VOID")
_FLOAT_MAX = (2 - 2**-23) * 2.0**127


def _types_allowed(element: Column) -> Column:
    """Every known field is absent, null or a number of the right kind."""
    ok = F.lit(True)
    for field in SAMPLE_COLUMNS:
        kind = F.schema_of_variant(element[field])
        right = kind.isin(*_INTEGER_TYPES)
        if field in JSON_FLOAT_FIELDS:
            right = right | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        ok = ok & F.coalesce(right, F.lit(True))
    return ok


def _values_in_range(element: Column) -> Column:
    """The 32-bit fields fit. Any JSON number will do for an axis."""
    ok = F.lit(True)
    for field in JSON_INT_FIELDS:
        # few values are null, so most are read once
        fits = F.try_variant_get(element[field], "$", "int").isNotNull()
        ok = ok & (fits | F.try_variant_get(element[field], "$", "long").isNull())
    return ok


def _sample(element: Column, columns: Sequence[str] = SAMPLE_COLUMNS) -> Column:
    """The ``columns`` of an element with the table's types. Absent and null fields become 0. An axis value beyond
    the range of a float, which decodes as infinite, becomes the largest float."""

    def value(field: str) -> Column:
        if field in JSON_FLOAT_FIELDS:
            given = F.coalesce(F.try_variant_get(element[field], "$", "float"), F.lit(0.0))
            return F.greatest(F.lit(-_FLOAT_MAX), F.least(F.lit(_FLOAT_MAX), given)).cast("float")
        width = "long" if field in JSON_LONG_FIELDS else "int"
        return F.coalesce(F.try_variant_get(element[field], "$", width), F.lit(0)).cast(width)

    return F.struct(*[value(c).alias(c) for c in columns])


def _read(body: Column) -> Column:
    """A body as the first element of an array that has a second, empty one.

    A JSON parser stops after the first value. Read this way, a body that something follows
    gives another number of elements or none.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), _KNOWN_FIELDS, _STRICT)


def _parsed(bodies: DataFrame, *extra: Column) -> DataFrame:
    """One row per body: its identity and ``_elements``, null if the body is not an array of objects."""
    read = _read(F.col("body"))
    one = bodies.select("upload_id", "endpoint", "received_at", *extra, read.alias("_read"))
    return one.withColumn("_elements", F.when(F.size("_read") == 2, F.get("_read", F.lit(0)))).drop("_read")


def _status(elements: Column) -> Column:
    is_ok = F.forall(elements, lambda e: e.isNotNull() & _types_allowed(e) & _values_in_range(e))
    return F.when(F.size(elements) == 0, STATUS_EMPTY).when(is_ok, STATUS_OK).otherwise(STATUS_REJECTED)


def keep_sound(objects: Column) -> Column:
    """Those of the JSON texts ``objects`` that alone in an array would make a valid upload."""
    read = F.transform(objects, lambda text: F.struct(text.alias("text"), _read(F.concat(F.lit("["), text, F.lit("]"))).alias("read")))
    sound = F.filter(read, lambda one: (F.size(one["read"]) == 2) & (_status(F.get(one["read"], F.lit(0))) == STATUS_OK))
    return F.transform(sound, lambda one: one["text"])


def parse_uploads(bodies: DataFrame, columns: Sequence[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Judge and decode every upload body.

    Input columns: upload_id, endpoint, received_at, body.
    Output: upload_id, endpoint, received_at, status, n_samples and samples, the
    decoded array (fields in sample-table order, null unless status is ok).
    All known fields are judged, but only ``columns`` are decoded, which takes longest.
    """
    elements = F.col("_elements")
    judged = _parsed(bodies).withColumn("status", _status(elements))
    is_ok = F.col("status") == STATUS_OK
    return judged.select(
        "upload_id",
        "endpoint",
        "received_at",
        "status",
        F.when(is_ok, F.size(elements)).otherwise(0).cast("int").alias("n_samples"),
        F.when(is_ok, F.transform(elements, lambda e: _sample(e, columns))).alias("samples"),
    )


def parse_by_upload(bodies: DataFrame, columns: Sequence[str] = SAMPLE_COLUMNS) -> DataFrame:
    """As :func:`parse_uploads`, for jobs that go on by upload: what follows needs no further exchange.

    The bodies are dealt by upload before they are parsed, as text packs better than samples.
    """
    return parse_uploads(bodies.repartition("upload_id"), columns)


# Outcome of a body, in the order the checks apply; the first failing check names it.
OUTCOME_OK = STATUS_OK
OUTCOME_EMPTY = "empty"              # a valid array without elements
OUTCOME_MALFORMED = "malformed"      # not strict JSON: cut off, bare NaN or Infinity tokens, stray commas
OUTCOME_NOT_ARRAY = "not_array"      # valid JSON, but the body is not an array
OUTCOME_NOT_OBJECT = "not_object"    # an element is not a JSON object (null included)
OUTCOME_WRONG_TYPE = "wrong_type"    # a known field holds a string, boolean, object, array, or a fraction for an integer
OUTCOME_OUT_OF_RANGE = "out_of_range"  # a 32-bit field overflows


def upload_outcomes(bodies: DataFrame) -> DataFrame:
    """Every upload with its outcome: ``ok`` or the reason it was set aside, and its size.

    Columns: upload_id, endpoint, received_at, outcome, n_bytes. Uses the parse and
    the rules of :func:`parse_uploads`, so the outcome is ``ok`` exactly when the
    status is. No row is filtered on the outcome, which keeps the parse from being
    copied into a pushed-down predicate.
    """
    parsed = _parsed(bodies, "body", F.octet_length("body").cast("long").alias("n_bytes"))
    elements = F.col("_elements")
    status = _status(elements)
    # only for bodies that are no array of objects: what they are, if they are one JSON value
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}")))
    kind = F.schema_of_variant(F.try_variant_get(wrapped, "$.v", "variant"))
    one_value = F.schema_of_variant(wrapped) == F.concat(F.lit("OBJECT<v: "), kind, F.lit(">"))
    other = F.when(~F.coalesce(one_value, F.lit(False)), OUTCOME_MALFORMED).when(
        kind.startswith("ARRAY<"), OUTCOME_NOT_OBJECT).otherwise(OUTCOME_NOT_ARRAY)
    outcome = (
        F.when(status == STATUS_OK, OUTCOME_OK)
        .when(status == STATUS_EMPTY, OUTCOME_EMPTY)
        .when(elements.isNull(), other)
        .when(F.exists(elements, lambda e: e.isNull()), OUTCOME_NOT_OBJECT)
        .when(F.exists(elements, lambda e: ~_types_allowed(e)), OUTCOME_WRONG_TYPE)
        .otherwise(OUTCOME_OUT_OF_RANGE)
    )
    return parsed.select("upload_id", "endpoint", "received_at", outcome.alias("outcome"), "n_bytes")


def validate_uploads(bodies: DataFrame) -> DataFrame:
    """One row per upload: upload_id, endpoint, status ('ok', 'empty', 'rejected'), n_samples."""
    return parse_uploads(bodies).select("upload_id", "endpoint", "status", "n_samples")


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Quarantine view of parsed uploads: the rejected ones. Empty uploads are valid."""
    return uploads.where(F.col("status") == STATUS_REJECTED).select("upload_id", "endpoint", "received_at", "status")


def rejected_bodies(bodies: DataFrame) -> DataFrame:
    """Those of ``bodies`` that are rejected, with the same columns.

    The pass that judges them blanks all others, and these are left out after a checkpoint. A filter
    on the parse result, or what follows it, would be pushed down to all bodies.
    """
    known = ("upload_id", "endpoint", "received_at")
    judged = _parsed(bodies, *[F.col(c) for c in bodies.columns if c not in known]).withColumn("_status", _status(F.col("_elements")))
    blanked = judged.withColumn("body", F.when(F.col("_status") == STATUS_REJECTED, F.col("body")))
    return reliable_checkpoint(blanked.select(*bodies.columns)).where(F.col("body").isNotNull())


def explode_samples(uploads: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ok uploads: upload_id, endpoint, received_at, pos, the decoded
    sample columns, and any extra upload-level columns named in ``carry``.

    ``samples`` is null unless an upload is ok, so no filter on the parse result is
    needed. That matters: a filter on a parsed column would be pushed below the
    parse by the optimizer and make it run twice (the same holds for the
    non-null filter Spark infers for a plain explode, hence the outer form).
    """
    exploded = uploads.select(
        "upload_id", "endpoint", "received_at", *carry, F.posexplode_outer("samples").alias("pos", "_e")
    ).where(F.col("pos").isNotNull())
    return exploded.select(
        "upload_id",
        "endpoint",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_e")[c].alias(c) for c in uploads.schema["samples"].dataType.elementType.names],
        *carry,
    )


def decoded_samples(uploads: DataFrame) -> DataFrame:
    """One typed row per array element of the ok uploads, of both endpoints.

    Columns: upload_id, endpoint, pos, imei, height, weight, age, gender, activity,
    timestamp, x, y, z. Repeated elements stay separate rows; pos is the 0-based
    array index. Arrival order for later jobs is (received_at, upload_id, pos).
    """
    return explode_samples(uploads).select("upload_id", "endpoint", "pos", *SAMPLE_COLUMNS)


def read_uploads(bodies: DataFrame) -> DataFrame:
    """Parse bodies into :func:`decoded_samples`."""
    return decoded_samples(parse_uploads(bodies))


def _relative_path(path: Column, root: str) -> Column:
    """Path of a file relative to ``root``: the archive name an upload is known by."""
    root_path = root.split("://", 1)[-1] if "://" in root else os.path.abspath(root)
    root_path = root_path.rstrip("/")
    return F.regexp_replace(path, "^.*?" + _regex_escape(root_path) + "/", "")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in text)


def upload_files_frame(files: DataFrame, root: str) -> DataFrame:
    """Shape whole-text file rows (from ``text`` with wholetext) into upload bodies.

    The upload_id is the file's path below ``root``; the endpoint is the directory
    below ``incoming`` (``data`` or ``recognize``); received_at is the file's
    modification time, so arrival order is the order files were stored in.
    """
    upload_id = _relative_path(F.col("_metadata.file_path"), root)
    return files.select(
        upload_id.alias("upload_id"),
        F.regexp_extract(upload_id, "(?:^|/)(data|recognize)/", 1).alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def read_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of archived upload files under ``root``, one upload per file."""
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
    return upload_files_frame(files, root)


def _listing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that looks many files up in each task.

    Spark looks up every file of a micro-batch, by default in a task of its own.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    return session


def stream_upload_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of upload files as they land under ``root``, oldest first.

    A file is one row, so a micro-batch never splits an upload. No file is too old to be
    read: uploads arrive days or weeks late.
    """
    reader = (
        _listing_session(spark).readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return upload_files_frame(reader.load(root), root)
