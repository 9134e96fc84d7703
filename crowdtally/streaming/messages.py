"""User messages for clients that connect while the topic is being written.

A client gets what is written from its connection on. In the message log that is
the source's own starting position; over stored history, the end of each partition at
a past moment is looked up first, and older payloads are left out before they are parsed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.operators import users
from crowdtally.session import job_folder
from crowdtally.sources import tables
from crowdtally.streaming import jobs
from crowdtally.streaming.source import read_table_stream

MESSAGE_SCHEMA = "partition int, offset long, name string, message string"
SHOWTIME = dt.datetime(2026, 6, 12, 21, tzinfo=dt.timezone.utc)


def topic_end(log: DataFrame, moment: dt.datetime) -> DataFrame:
    """Per partition, the offset that the next record had at a moment; none if nothing has come since."""
    return log.filter(F.col("timestamp") >= F.lit(moment)).groupBy("partition").agg(F.min("offset").alias("end"))


def live_messages(spark: SparkSession, root: str, connected: dt.datetime, client: str | None = None) -> DataFrame:
    """The messages that a client connected at a moment has been sent; called again, the client gets what is new.

    Another connection is another ``client``, which starts at the topic's end anew.
    """
    base = job_folder(spark, "live_messages", client or uuid.uuid4().hex)
    log = tables.read_table(spark, root, tables.TWEET_LOG)
    # One row for each partition of the log.
    ends = F.broadcast(topic_end(log, connected))
    stream = read_table_stream(spark, root)
    since = stream.join(ends, "partition").filter(F.col("offset") >= F.col("end")).select(*stream.columns)
    (users.user_messages(jobs.decoded_stream(since)).writeStream.format("parquet").option("path", f"{base}/messages")
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/messages")


def live_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """The messages of a client that connects in the middle of the show."""
    return live_messages(spark, root, SHOWTIME)
