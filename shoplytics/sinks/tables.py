"""Partitioned Parquet tables with replace-by-partition and keyed-merge writes.

Plain Parquet has no ``MERGE``.  A keyed upsert adds rows with new keys as files
of their own.  Only where a stored row changes, its partition is rewritten: the other
rows and the changed ones are staged, then replace exactly those partitions (dynamic
partition overwrite).  Rows that change nothing are left out first, so a replayed
batch writes nothing.  A partition of very many files is written anew as few.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/shoplytics/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This computes the rows a single time, cuts their lineage and survives a
    lost executor; the optimizer also learns the size of the result.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def table_exists(spark: SparkSession, path: str) -> bool:
    file_system, folder = _file_system(spark, path)
    return file_system.exists(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    file_system, folder = _file_system(spark, path)
    if not file_system.exists(folder):
        return []
    return [f.getPath().getName() for f in file_system.listStatus(folder) if f.isDirectory()]


def _number_of_files(spark: SparkSession, path: str) -> int:
    file_system, folder = _file_system(spark, path)
    return sum(f.isFile() for f in file_system.listStatus(folder))


def partition_folder(col: str, value) -> str:
    """Folder name of one partition of a table."""
    return f"{col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str, file_format: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(file_format)
        .save(path)
    )


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values of a batch (a short list of days)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def any_of(col: str, values: list) -> Column:
    """Whether a partition column has one of ``values``, null among them."""
    # A date goes as text, since those before the year 1000 have no literal.
    known = [F.lit(v.isoformat()).cast("date") if isinstance(v, dt.date) else v for v in values if v is not None]
    found = F.col(col).isin(known)
    return F.coalesce(found, F.lit(None in values))


def _write_partitions(df: DataFrame, path: str, col: str, values: list) -> None:
    """Give the partitions ``values`` exactly the rows of ``df``, a stored table.
    A partition left without rows gets an empty file."""
    left = touched_values(df, col)
    if left:
        overwrite_partitions(df, path, col)
    nothing = df.limit(0).drop(col)
    for value in set(values) - set(left):
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_folder(col, value)}")


def replace_partitions(df: DataFrame, path: str, col: str, where: Column | None = None) -> None:
    """Replace the partitions that ``where`` selects (default: all) by the rows of ``df``.

    Unlike :func:`overwrite_partitions` this also empties selected partitions for
    which ``df`` has no rows.  ``df`` may read the table itself.
    """
    spark = df.sparkSession
    fresh = stored(df, "replacement")
    old = []
    if table_exists(spark, path):
        table = spark.read.parquet(path)
        old = touched_values(table if where is None else table.filter(where), col)
    _write_partitions(fresh, path, col, old)


def once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as first written to ``path``: a batch that is run again finds the same rows
    there, even if the tables that they came from have changed since."""
    spark = df.sparkSession
    if not table_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batch_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder for what one batch has to remember until it is done.

    If the batch fails, the folder stays for its next run.  A folder made by this run
    is removed at the end; one left by an earlier run stays.
    """
    made_here = not table_exists(spark, path)
    yield path
    if made_here:
        file_system, folder = _file_system(spark, path)
        file_system.delete(folder, True)


def _matching(keys: list[str]) -> Column:
    return F.expr(" AND ".join(f"a.`{k}` <=> b.`{k}`" for k in keys))


def _changes(batch: DataFrame, table: DataFrame, keys: list[str], col: str, order_cols, keep: str, live) -> DataFrame:
    """Batch rows that change the table, with the partition (``_was``) that holds their key now."""
    compared = order_cols or [c for c in batch.columns if c not in keys and c != live]
    if col in keys:
        table = table.filter(any_of(col, touched_values(batch, col)))
    held = table.select(*keys, F.col(col).alias("_was"), F.struct(*compared).alias("_old"))
    held = held.alias("a").join(batch.select(*keys).alias("b"), _matching(keys), "left_semi")
    both = batch.alias("a").join(held.alias("b"), _matching(keys), "left")
    old, new = F.col("b._old"), F.struct(*[F.col(f"a.{c}") for c in compared])
    wins = {"min": new < old, "max": new > old, "replace": ~new.eqNullSafe(old)}[keep]
    changed = old.isNull() | wins
    if live:
        changed = F.when(F.col(f"a.{live}"), changed).otherwise(old.isNotNull())
    return both.filter(changed).select("a.*", "b._was", old.isNotNull().alias("_held"))


def upsert(
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    folder: str,
    order_cols: list[str] | None = None,
    keep: str = "replace",
    live: str | None = None,
    most_files: int = 100,
) -> None:
    """Merge ``batch``, one row per key, into the table at ``path``, which holds one row per key.

    ``keep`` says which row of a key stays: ``"min"`` or ``"max"`` by ``order_cols``, or
    ``"replace"`` for the batch's.  Where the flag column ``live`` is false, the key is deleted.

    Rows with new keys are added to their partitions; only partitions where a stored row changes
    are rewritten, and those with over ``most_files`` files.  If ``partition_col`` is no key, a key
    can move to another partition; its old one is found by a scan of the key columns.
    ``folder`` belongs to this merge in this batch: run again, it ends with the same table.
    """
    spark = batch.sparkSession
    cols = [c for c in batch.columns if c != live]
    schema = batch.select(*cols).schema
    exists = table_exists(spark, path)
    table = spark.read.schema(schema).parquet(path).select(*cols) if exists else spark.createDataFrame([], schema)
    batch = once(batch, f"{folder}/batch")
    runs_again = table_exists(spark, f"{folder}/changes/_SUCCESS")
    changes = once(_changes(batch, table, keys, partition_col, order_cols, keep, live), f"{folder}/changes")
    kept = changes.filter(F.col(live)) if live else changes
    held = changes.filter("_held")
    places = held.select(F.col("_was").alias(partition_col)).union(kept.filter("_held").select(partition_col))
    rewritten = touched_values(places, partition_col)
    if rewritten:
        others = table.filter(any_of(partition_col, rewritten)).alias("a").join(
            changes.select(*keys).alias("b"), _matching(keys), "left_anti"
        )
        merged = others.unionByName(kept.filter(any_of(partition_col, rewritten)).select(*cols))
        _write_partitions(once(merged, f"{folder}/merged"), path, partition_col, rewritten)
    new = kept.filter(~any_of(partition_col, rewritten)).select(*cols)
    grown = touched_values(new, partition_col)
    if not grown:
        return
    if runs_again and table_exists(spark, path):  # some of them may have been added before
        there = spark.read.schema(schema).parquet(path).filter(any_of(partition_col, grown))
        new = new.alias("a").join(there.alias("b"), _matching(keys), "left_anti")
    new.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    _merge_files(spark, path, partition_col, grown, f"{folder}/few-files", most_files)


def _merge_files(spark: SparkSession, path: str, col: str, values: list, folder: str, most: int) -> None:
    """Write those of the partitions ``values`` that have over ``most`` files anew.  The rows are
    staged first, so that a partition lost on the way comes back when the batch runs again."""
    crowded = [v for v in values if _number_of_files(spark, f"{path}/{partition_folder(col, v)}") > most]
    if crowded or table_exists(spark, f"{folder}/_SUCCESS"):
        rows = once(spark.read.parquet(path).filter(any_of(col, crowded)).hint("rebalance", col), folder)
        overwrite_partitions(rows.hint("rebalance", col), path, col)
