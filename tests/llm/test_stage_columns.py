"""Pipeline stages on documents whose extra columns have the names that jobs use themselves."""

import pytest

from corpus_pipeline import STAGES

CLASHING = ("one", "leaked", "row", "doc", "hash", "fingerprint", "component", "text_hash", "left", "size", "count", "key")


@pytest.mark.parametrize("stage", [function for _, function in STAGES[:-1]])
def test_any_extra_column_passes_through(spark, sf0001, stage):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    named = docs.selectExpr("*", *(f"concat('{name}', doc_id) as {name}" for name in CLASHING))
    kept = stage(spark, named, sf0001)
    assert kept.columns == named.columns
    rows = kept.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in CLASHING)
