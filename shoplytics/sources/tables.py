"""Reading the landed Parquet tables by name.

Tables live as ``<data_dir>/<name>.parquet``.  Batch reads go through
``spark.read.parquet`` so filters and column selections reach the scan;
streaming reads watch ``data_dir`` for files of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "partition int, offset bigint, msg_time timestamp, value string"

CHANGE_SCHEMA = (
    "seq bigint, log_file string, log_pos bigint, exec_time timestamp, entry_type string, "
    "db string, tbl string, op string, "
    "rows array<struct<before: array<struct<name: string, value: string>>, "
    "after: array<struct<name: string, value: string>>>>"
)

ORDER_LINE_SCHEMA = (
    "id bigint, order_id bigint, sku_id bigint, sku_name string, img_url string, order_price decimal(10,2), "
    "sku_num bigint, create_time timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the landed table ``<data_dir>/<name>.parquet``, a file or a folder of part files.

    The file source tracks processed files in the query checkpoint, which
    gives the same exactly-once replay as topic offsets.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may be that of a single file; nothing else in the folder is listed.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def read_folder_stream(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet part files, e.g. one file per landed batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
