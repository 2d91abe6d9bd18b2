"""The set of devices seen on each day, kept by a stream of start-ups.

A day's set has two parts.  Bitmaps hold one bit for the hash of each device; a device
whose bit is not set is new to the day, which settles most new devices at the cost of a
few kilobytes.  For the others, the day's list of device ids decides, of which only
those in the batch are looked up.  Both parts only grow by what a batch adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.activity import DAU_COLUMNS, daily_devices
from shoplytics.sinks.batches import add_batch, merge_batches
from shoplytics.sinks.tables import any_of, once, read_or_empty, touched_values
from shoplytics.sources.topics import parse_startup_records
from shoplytics.streaming.logs import reject_record, write_rejects
from shoplytics.streaming.runner import start_batches

SET_SCHEMA = "mid string, log_date date, batch string"
BITMAP_SCHEMA = "bucket bigint, bits binary, log_date date, batch string"


def merged_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One bitmap for each bucket (and day, if the rows have one) of devices seen in any batch."""
    keys = [c for c in ("log_date", "bucket") if c in bitmaps.columns]
    return bitmaps.groupBy(*keys).agg(F.bitmap_or_agg("bits").alias("bits"))


def _bit_is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0


def new_to_their_day(devices: DataFrame, sets: DataFrame, bitmaps: DataFrame, bits_a_day: int) -> DataFrame:
    """Rows of ``devices``, one per ``log_date`` and ``mid``, whose device is in no set of that day."""
    bit = F.pmod(F.xxhash64("mid"), F.lit(bits_a_day).cast("bigint"))
    placed = devices.withColumn("bucket", F.bitmap_bucket_number(bit)).withColumn("position", F.bitmap_bit_position(bit))
    known = placed.join(merged_bitmaps(bitmaps), ["log_date", "bucket"], "left")
    maybe_seen = F.coalesce(_bit_is_set(F.col("bits"), F.col("position")), F.lit(False))
    judged = known.withColumn("maybe_seen", maybe_seen).select(*devices.columns, "maybe_seen")
    looked_up = judged.filter("maybe_seen").join(sets.select("log_date", "mid"), ["log_date", "mid"], "left_anti")
    return judged.filter(~F.col("maybe_seen")).unionByName(looked_up).drop("maybe_seen")


def start_seen_device_stream(
    startup_records: DataFrame, base: str, rejects: str, checkpoint: str, bits_a_day: int = 1 << 30,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each day's set under ``base`` and pass on one start-up per device new to its day.

    ``sets`` and ``bitmaps`` are the two parts of the sets; ``devices`` gets what passes, the
    batch's earliest start-up of each new device.  ``bits_a_day`` should be several times the devices of
    a busy day: with fewer bits, more devices are looked up, and the result stays the same.
    """
    parsed = parse_startup_records(startup_records).withColumn("record", reject_record())

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        spark = batch.sparkSession
        write_rejects(batch, rejects, name)
        valid = batch.filter(F.col("reason").isNull() & F.col("log_date").isNotNull())
        found = daily_devices(valid).select(*DAU_COLUMNS)
        days = any_of("log_date", touched_values(valid, "log_date"))
        sets = read_or_empty(spark, f"{base}/sets", SET_SCHEMA).filter(days)
        bitmaps = read_or_empty(spark, f"{base}/bitmaps", BITMAP_SCHEMA).filter(days)
        # Staged, as the same devices are seen ones as soon as the sets have grown.
        new = once(new_to_their_day(found, sets, bitmaps, bits_a_day), f"{folder}/new")
        add_batch(new, f"{base}/devices", ["log_date"], name)
        bit = F.pmod(F.xxhash64("mid"), F.lit(bits_a_day).cast("bigint"))
        grown = new.groupBy("log_date", F.bitmap_bucket_number(bit).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
        )
        # The list comes before the bitmaps: a bit without a list entry costs a look, not a device.
        for rows, table, resolve in ((new.select("mid", "log_date"), "sets", DataFrame.distinct), (grown, "bitmaps", merged_bitmaps)):
            add_batch(rows, f"{base}/{table}", ["log_date"], name)
            merge_batches(rows, f"{base}/{table}", ["log_date"], name, f"{folder}/{table}", resolve)

    return start_batches(parsed, handle, checkpoint, trigger)


def seen_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices of each day's set: ``log_date, mid``."""
    return read_or_empty(spark, f"{base}/sets", SET_SCHEMA).select("log_date", "mid").distinct()
