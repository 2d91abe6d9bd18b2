"""The corpus pipeline end to end on the smallest tables, and its stages on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shoplytics.sinks.tables import stored
from tests.conftest import sf_dir


def test_stages_keep_columns_and_shrink_the_corpus(spark):
    docs = spark.read.parquet(f"{sf_dir('0.001')}/documents.parquet")
    columns, n = docs.columns, docs.count()
    packed = corpus_pipeline.run(spark, sf_dir("0.001"))
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * n < kept < n
    assert columns == corpus_pipeline.drop_exact_copies(spark, docs, sf_dir("0.001")).columns


def _left_by_filters(spark, docs):
    """What all stages before packing leave; each keeps the columns."""
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, docs, sf_dir("0.001")), "stage")
        assert left.columns == docs.columns, name
        docs = left
    return docs


def test_null_empty_long_and_repeated_rows_with_clashing_columns(spark):
    # The last columns have names that the stages use for columns of their own.
    clashing = {name: F.lit("own") for name in ("salt", "digest", "score", "hash", "item_id", "similarity", "text_hash", "start", "kept")}
    long = " ".join(f"harbour{n}" for n in range(20_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (5, long), (None, "A quiet walk along the river bank."), (6, "Fresh bread, baked daily.")]
    left = _left_by_filters(spark, spark.createDataFrame(rows, "doc_id long, text string").withColumns(clashing))
    # Of the blank texts the one with most characters stays, of the long ones the smallest id.
    assert sorted((r.doc_id or 0, r.salt) for r in left.collect()) == [(0, "own"), (3, "own"), (4, "own"), (6, "own")]
    packed = corpus_pipeline.pack(spark, left, sf_dir("0.001"))
    assert {r.doc_id for r in packed.collect()} == {None, 3, 4, 6}


def test_empty_table(spark):
    left = _left_by_filters(spark, spark.createDataFrame([], "doc_id long, text string"))
    assert left.count() == 0 and corpus_pipeline.pack(spark, left, sf_dir("0.001")).count() == 0
