"""Late-vote audit: how many votes the live round stream left out as too late.

A vote that reaches the topic after its round has been closed is dropped by the
stream. The whole log knows better: counting it again, and subtracting what the
stream stored for the same rounds, gives the votes that were lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.operators import rounds
from crowdtally.session import job_folder
from crowdtally.streaming import jobs


def dropped_votes(stored: DataFrame, recounted: DataFrame, watermark_ms: int | None) -> DataFrame:
    """Per round and category with lost votes: round_start, category, dropped.

    Both inputs hold round_start, category and votes. Rounds that end after the
    stream's watermark are still open and have lost nothing yet.
    """
    closed = recounted.filter(F.col("round_start") <= timecols.ms_to_ts(F.lit((watermark_ms or 0) - timecols.ROUND_MS)))
    kept = stored.select("round_start", "category", F.col("votes").alias("kept"))
    return (closed.join(kept, ["round_start", "category"], "left")
            .select("round_start", "category", (F.col("votes") - F.coalesce("kept", F.lit(0))).alias("dropped"))
            .filter("dropped > 0"))


def late_vote_audit_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Let the round stream read what is new in the topic, then report the votes it has dropped so far."""
    run_id = run_id or uuid.uuid4().hex
    stored = jobs.run_round_counts(spark, root, run_id)
    checkpoint = f"{job_folder(spark, 'round_counts', run_id)}/checkpoint"
    return dropped_votes(stored, rounds.round_counts_job(spark, root), jobs.newest_watermark(spark, checkpoint))
