"""Playback schedule: when each playlist's clips play.

The clip player loops on a fixed grid (epoch multiples of 4,363,900 µs). A
playlist starts at the first grid point at or after its round's end and
plays until the next playlist starts; the last one has no stop yet. The
``lead`` window runs over one row per round (a bounded, time-ordered
series), never over votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.operators import rounds


def play_intervals(lists: DataFrame, round_ms: int = timecols.ROUND_MS,
                   loop_us: int = timecols.PLAY_LOOP_US) -> DataFrame:
    end_us = F.unix_micros(F.col("round_start")) + round_ms * 1000
    start_us = end_us + F.pmod(-end_us, F.lit(loop_us))
    timed = lists.select(start_us.alias("start_us"), "sounds")
    w = Window.orderBy("start_us")
    spans = timed.select(
        F.timestamp_micros(F.col("start_us")).alias("start"),
        F.timestamp_micros(F.lead("start_us").over(w)).alias("stop"), "sounds")
    clips = spans.select("start", "stop", F.posexplode("sounds").alias("pos", "path"))
    return clips.select(
        "start", "stop", (F.col("pos") + 1).cast("int").alias("position"), "path",
        F.substring_index("path", ".", 1).alias("clip_name"),
        F.concat(F.lit("audio/"), F.regexp_replace("path", r"^\s+|\s+$", "")).alias("url"))


def play_intervals_job(spark, root):
    return play_intervals(rounds.playlist_rounds_job(spark, root))
