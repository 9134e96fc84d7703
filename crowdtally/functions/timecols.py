"""Time columns: epoch milliseconds, aligned spans and UTC text.

Spans are computed on integer milliseconds, so a vote exactly on a
boundary belongs to the later span and nothing depends on the session
time zone. Text formatting goes through TIMESTAMP_NTZ for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUND_MS = 30_000          # one playlist round
TICK_MS = 5_000            # one chart tick
RESET_MS = 30_200          # the chart's reset period
COMMIT_MS = 5_000          # the user pipeline's commit interval
PLAY_LOOP_US = 4_363_900   # one playback loop of the clip player, in microseconds

# Record timestamps before this instant are counts of seconds that a writer
# stored as milliseconds.
SECONDS_CUTOFF = "2000-01-01 00:00:00"

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def span_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned half-open span of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def ts_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def normalized_record_time(ts: Column) -> Column:
    """The stored record time, with seconds-read-as-milliseconds repaired."""
    cutoff = F.to_timestamp(F.lit(SECONDS_CUTOFF + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return F.when(ts < cutoff, F.timestamp_micros(F.unix_micros(ts) * 1000)).otherwise(ts)


def utc_text(ms: Column) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss.SSS' in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    local = F.timestamp_add("MILLISECOND", ms, epoch)
    return F.date_format(local, TEXT_FORMAT)
