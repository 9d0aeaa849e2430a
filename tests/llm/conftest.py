"""Helpers for the corpus operator tests."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENT_SCHEMA)

    return build


@pytest.fixture
def save_table(tmp_path):
    """Write a DataFrame as a table of a new data folder and return the folder."""

    def save(name, df):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return save
