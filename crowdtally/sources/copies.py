"""Taking each record of a log once, without moving payloads.

A log reader may deliver a record several times: rows that are equal in partition
and offset are copies. Removing them by a plain de-duplication would shuffle every
payload to find the few that repeat. Here the repeats are found first, from
partitions and offsets alone:

1. Offsets are put into bitmaps of 64. A bitmap with fewer bits set than rows counted
   has copies, and a second bitmap, of the offsets seen an odd number of times,
   tells which ones. What is shuffled is one short row for 64 records. The bitmaps
   with copies are sent to all tasks if they are few, so no log row is shuffled.
2. Of the repeated records, the place of one row, its file and number, is noted.
3. The log is read, and of repeated records only the noted row passes. The notes
   are sent to all tasks if they are few, so payloads stay where they are read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtally.session import stored

KEY = ["partition", "offset"]

# Repeated records or bitmaps whose notes are sent to all tasks, about 25 bytes each. Where
# there are more, Spark joins them by a shuffle.
MOST_SENT = 4_000_000


def repeated_records(rows: DataFrame) -> DataFrame:
    """The repeated records of ``rows`` (partition, offset, file, row), each with the place of one of its rows."""
    bit = F.expr("shiftleft(1L, cast(offset & 63 as int))")
    block = F.expr("shiftright(offset, 6)")
    blocks = rows.groupBy("partition", block.alias("block")).agg(
        F.count("*").alias("n"), F.bit_or(bit).alias("seen"), F.bit_xor(bit).alias("odd")).filter("n > bit_count(seen)")
    # An offset seen three times is odd as well, so then all of its block are looked at.
    twice = F.expr("if(n - bit_count(seen) = bit_count(seen & ~odd), seen & ~odd, seen)").alias("twice")
    wanted = noted(blocks.select("partition", "block", twice), "repeated_blocks")
    if wanted is None:
        return rows.select(*KEY, F.struct("file", "row").alias("kept")).limit(0)
    return rows.withColumn("block", block).join(wanted, ["partition", "block"]).filter(
        bit.bitwiseAND(F.col("twice")) != 0).groupBy(*KEY).agg(
        F.count("*").alias("n"), F.min(F.struct("file", "row")).alias("kept")).filter("n > 1").select(*KEY, "kept")


def noted(records: DataFrame, name: str) -> DataFrame | None:
    """Notes on some records or bitmaps, stored once and ready to be joined with the rows of a log; none if there are none."""
    notes = stored(records, name)
    count = notes.count()
    return None if not count else F.broadcast(notes) if count <= MOST_SENT else notes


def keep_one(placed: DataFrame) -> DataFrame:
    """``placed`` (partition, offset, _place, ...) with one row a record; ``_place``, of a file and a row number, tells rows apart."""
    notes = noted(repeated_records(placed.select(*KEY, "_place.*")), "repeated_records")
    if notes is None:
        return placed
    return placed.join(notes, KEY, "left").filter(F.coalesce(F.col("_place") == F.col("kept"), F.lit(True))).select(*placed.columns)


def once_each(log: DataFrame) -> DataFrame:
    """``log`` (partition, offset, ...) with one row a record.

    Rows of files are told apart by their place. A log that isn't read from files
    is de-duplicated by a shuffle.
    """
    try:
        placed = log.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                          F.col("_metadata.row_index").alias("row")).alias("_place"))
    except AnalysisException:
        return log.dropDuplicates(KEY)
    return keep_one(placed).select(*log.columns)
