"""Headerless three-axis CSV files exported from devices.

Lines arrive as rows (path, line_no, line). A line is a sample when, once
surrounding spaces, tabs and carriage returns are stripped, it holds exactly
three comma-separated decimal numbers (optional sign, digits, optional fraction
and exponent, spaces around each allowed) with finite values. Blank lines are
skipped; every other line (a header, NaN, ';' separators, a unit suffix, a
missing or extra field) is set aside in a quarantine frame with its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXIS_PREFIX = "exports/axis/"
_NUMBER = r"^[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*$"


def _stripped(line: Column) -> Column:
    return F.regexp_replace(line, r"^[ \t\r]+|[ \t\r]+$", "")


def _classified(lines: DataFrame, prefix: str) -> DataFrame:
    picked = lines.where(F.col("path").startswith(prefix))
    text = _stripped(F.col("line"))
    fields = F.split(text, ",", -1)
    values = [F.regexp_replace(F.try_element_at(fields, F.lit(i + 1)), r"^[ \t]+|[ \t]+$", "").try_cast("double") for i in range(3)]
    finite = [(~F.isnan(v)) & (F.abs(v) != F.lit(float("inf"))) for v in values]
    well_formed = (F.size(fields) == 3) & F.forall(fields, lambda f: f.rlike(_NUMBER))
    ok = well_formed & finite[0] & finite[1] & finite[2]
    return picked.select(
        "path", "line_no", "line",
        (text == "").alias("_blank"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        values[0].alias("x"), values[1].alias("y"), values[2].alias("z"),
    )


def read_axis_csv(lines: DataFrame, prefix: str = AXIS_PREFIX) -> DataFrame:
    """Parsed samples: path, line_no, x, y, z (doubles nearest to the text)."""
    c = _classified(lines, prefix)
    return c.where(F.col("_ok") & ~F.col("_blank")).select("path", F.col("line_no").cast("int"), "x", "y", "z")


def quarantined_axis_lines(lines: DataFrame, prefix: str = AXIS_PREFIX) -> DataFrame:
    """Non-blank lines that do not parse: path, line_no, line."""
    c = _classified(lines, prefix)
    return c.where(~F.col("_ok") & ~F.col("_blank")).select("path", F.col("line_no").cast("int"), "line")
