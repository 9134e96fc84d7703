"""Decoding tweet payloads with a fixed schema.

A payload is parsed once with ``from_json`` into VARIANT leaves. Keeping
each leaf as a variant preserves its JSON kind (string, number, object,
array), so the schema rules can be checked exactly as written rather than
through Spark's own coercions, which differ in two places: Spark rejects a
quoted number in a number field and accepts an object in a string field.

The rules for one payload:

* a null value, or the payload JSON ``null``, carries no tweet;
* the payload is *bad* when it is not valid UTF-8, is empty, does not
  begin with one complete JSON object (text after that object is
  ignored), or a schema field holds a value that cannot be read as its
  type: a number field given an object, an array or a non-numeric string
  (a string of decimal digits is read as that number), a string field
  given an object or an array, ``User`` or a hashtag entry that is not an
  object, or ``HashtagEntities`` that is not a list;
* field names are case-sensitive and unknown fields are ignored.

Decoding is a projection over the log; it runs inside whole-stage code
generation and needs no shuffle. Repeated rows of one record (same
partition and offset) are left out while the log is read, see ``copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtally.sources.copies import once_each

# Field kinds of the tweet schema.
NUMBER_LONG = "bigint"
NUMBER_INT = "int"
STRING = "string"
BOOLEAN = "boolean"

# Top-level tweet fields, in schema order, with their kinds.
TWEET_FIELDS = [
    ("CreatedAt", NUMBER_LONG), ("Id", NUMBER_LONG), ("Text", STRING),
    ("Source", STRING), ("Truncated", BOOLEAN), ("Favorited", BOOLEAN),
    ("Retweeted", BOOLEAN), ("FavoriteCount", NUMBER_INT), ("User", "user"),
    ("Retweet", BOOLEAN), ("RetweetCount", NUMBER_INT),
    ("HashtagEntities", "hashtags"),
]

# Author fields, in schema order, with their kinds.
USER_FIELDS = [
    ("Id", NUMBER_LONG), ("Name", STRING), ("ScreenName", STRING),
    ("Location", STRING), ("Description", STRING),
    ("ContributorsEnabled", BOOLEAN), ("ProfileImageURL", STRING),
    ("DefaultProfileImage", BOOLEAN), ("URL", STRING),
    ("FollowersCount", NUMBER_INT), ("FriendsCount", NUMBER_INT),
    ("FavouritesCount", NUMBER_INT), ("UtcOffset", NUMBER_INT),
    ("Lang", STRING), ("StatusesCount", NUMBER_INT), ("GeoEnabled", BOOLEAN),
    ("Verified", BOOLEAN), ("Translator", BOOLEAN),
    ("ListedCount", NUMBER_INT), ("FollowRequestSent", BOOLEAN),
]

# Hashtag entity fields with their kinds.
HASHTAG_FIELDS = [("Text", STRING), ("Start", NUMBER_INT), ("End", NUMBER_INT)]

CORRUPT = "_corrupt_record"

# Jackson-compatible strictness for the parser.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

DIGITS = r"^[0-9]+$"

DECODED_COLUMNS = [
    "partition", "offset", "record_ts", "created_at_ms", "tweet_id", "text",
    "source", "screen_name", "user_name", "image_url", "hashtags",
]


def _variant_struct(fields) -> str:
    return ", ".join(f"`{name}`: VARIANT" for name, _ in fields)


def _parse_schema() -> str:
    cols = [f"`{name}` VARIANT" for name, _ in TWEET_FIELDS]
    return ", ".join(cols + [f"`{CORRUPT}` STRING"])


USER_STRUCT = f"struct<{_variant_struct(USER_FIELDS)}>"
HASHTAG_STRUCT = f"struct<{_variant_struct(HASHTAG_FIELDS)}>"


def _present(v: Column) -> Column:
    """The field holds a non-null JSON value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def number_value(v: Column, sql_type: str) -> Column:
    return F.try_variant_get(v, "$", sql_type)


def string_value(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _leaf_bad(v: Column, kind: str) -> Column:
    """True when a present leaf cannot be read as its declared kind."""
    k = _kind(v)
    if kind in (NUMBER_LONG, NUMBER_INT):
        as_string = k == F.lit("STRING")
        bad = (_is_container(k)
               | (as_string & ~string_value(v).rlike(DIGITS))
               | (~as_string & ~(k == F.lit("BOOLEAN"))
                  & number_value(v, kind).isNull()))
    else:
        bad = _is_container(k)
    return _present(v) & F.coalesce(bad, F.lit(False))


def _struct_bad(obj: Column, fields) -> Column:
    checks = [_leaf_bad(obj[name], kind) for name, kind in fields]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def no_tweet(value: Column) -> Column:
    """Whether a payload is null or the JSON ``null``, told without parsing it.

    The start of the text settles nearly all payloads.
    """
    text, blank = value.cast("string"), F.lit(" \t\r\n")
    return value.isNull() | (F.ltrim(text, blank).startswith("null") & F.is_valid_utf8(value)
                             & (F.trim(text, blank) == "null"))


def parse_payload(value: Column) -> Column:
    """Parse a payload (BINARY) into the VARIANT-leaf tweet struct."""
    return F.from_json(value.cast("string"), _parse_schema(), PARSE_OPTIONS)


def payload_status(value: Column, parsed: Column, user_obj: Column,
                   tag_list: Column) -> Column:
    """'none' (no tweet), 'bad' or 'ok' for one payload.

    ``parsed`` is ``parse_payload(value)``; ``user_obj`` and ``tag_list``
    are the author struct and hashtag list cast from it, computed once in
    an earlier projection so the checks below read plain columns.
    """
    text = value.cast("string")
    is_json_null = F.trim(text, F.lit(" \t\r\n")) == F.lit("null")
    user = parsed["User"]
    tags = parsed["HashtagEntities"]

    def tag_bad(e: Column) -> Column:
        obj = F.try_variant_get(e, "$", HASHTAG_STRUCT)
        return _present(e) & (obj.isNull() | _struct_bad(obj, HASHTAG_FIELDS))

    leaf_fields = [(n, k) for n, k in TWEET_FIELDS if k not in ("user", "hashtags")]
    field_bad = (
        _struct_bad(parsed, leaf_fields)
        | (_present(user) & (user_obj.isNull() | _struct_bad(user_obj, USER_FIELDS)))
        | (_present(tags) & (tag_list.isNull()
                             | F.coalesce(F.exists(tag_list, tag_bad), F.lit(False))))
    )
    structural_bad = (
        ~F.is_valid_utf8(value)
        | (F.length(value) == 0)
        | parsed.isNull()
        | parsed[CORRUPT].isNotNull()
    )
    return (
        F.when(value.isNull(), F.lit("none"))
        .when(F.is_valid_utf8(value) & is_json_null, F.lit("none"))
        .when(structural_bad, F.lit("bad"))
        .when(field_bad, F.lit("bad"))
        .otherwise(F.lit("ok"))
    )


def tweet_columns(parsed: Column, user_obj: Column, tag_list: Column) -> list[Column]:
    """Typed tweet columns from a parsed payload (valid only for 'ok' rows)."""
    hashtags = F.coalesce(
        F.transform(tag_list, lambda e: string_value(
            F.try_variant_get(e, "$", HASHTAG_STRUCT)["Text"])),
        F.array().cast("array<string>"))
    return [
        number_value(parsed["CreatedAt"], NUMBER_LONG).alias("created_at_ms"),
        number_value(parsed["Id"], NUMBER_LONG).alias("tweet_id"),
        string_value(parsed["Text"]).alias("text"),
        string_value(parsed["Source"]).alias("source"),
        string_value(user_obj["ScreenName"]).alias("screen_name"),
        string_value(user_obj["Name"]).alias("user_name"),
        string_value(user_obj["ProfileImageURL"]).alias("image_url"),
        hashtags.alias("hashtags"),
    ]


TYPED_COLUMNS = DECODED_COLUMNS[3:]


_SQL_TYPES = {NUMBER_LONG: "BIGINT", NUMBER_INT: "INT", STRING: "STRING",
              BOOLEAN: "BOOLEAN"}


def _typed_struct(fields) -> str:
    return ", ".join(f"`{n}`: {_SQL_TYPES[k]}" for n, k in fields)


def _typed_schema() -> str:
    cols = []
    for name, kind in TWEET_FIELDS:
        if kind == "user":
            cols.append(f"`{name}` STRUCT<{_typed_struct(USER_FIELDS)}>")
        elif kind == "hashtags":
            cols.append(f"`{name}` ARRAY<STRUCT<{_typed_struct(HASHTAG_FIELDS)}>>")
        else:
            cols.append(f"`{name}` {_SQL_TYPES[kind]}")
    return ", ".join(cols + [f"`{CORRUPT}` STRING"])


def _starts_container(c: Column) -> Column:
    return F.coalesce(c.startswith("{") | c.startswith("["), F.lit(False))


def _fast_status(value: Column, typed: Column, empty: Column) -> Column:
    """Status from Spark's typed parse: 'none', 'bad', 'ok' or 'suspect'.

    Spark's typed parser rejects every kind mismatch except one: it reads
    an object or array given to a string field as its JSON text. It also
    rejects quoted numbers, which the tweet schema accepts. A row the typed
    parse rejects, or whose string fields begin with '{' or '[', is a
    'suspect' and is settled by the exact variant checks; every other row
    is decided here without them. ``empty`` is ``no_tweet(value)``.
    """
    user = typed["User"]
    strings = [typed[n] for n, k in TWEET_FIELDS if k == STRING]
    strings += [user[n] for n, k in USER_FIELDS if k == STRING]
    container = _starts_container(strings[0])
    for c in strings[1:]:
        container = container | _starts_container(c)
    container = container | F.coalesce(
        F.exists(typed["HashtagEntities"], lambda e: _starts_container(e["Text"])),
        F.lit(False))
    return (
        F.when(empty, F.lit("none"))
        .when(~F.is_valid_utf8(value) | (F.length(value) == 0), F.lit("bad"))
        .when(typed.isNull(), F.lit("bad"))
        .when(typed[CORRUPT].isNotNull() | container, F.lit("suspect"))
        .otherwise(F.lit("ok"))
    )


def _typed_columns(typed: Column) -> list[Column]:
    user = typed["User"]
    return [
        typed["CreatedAt"], typed["Id"], typed["Text"], typed["Source"],
        user["ScreenName"], user["Name"], user["ProfileImageURL"],
        F.coalesce(F.transform(typed["HashtagEntities"], lambda e: e["Text"]),
                   F.array().cast("array<string>")),
    ]


def classify_rows(log: DataFrame) -> DataFrame:
    """Every log row with its payload status and typed tweet columns.

    The payload is parsed once with Spark's typed parser. Only the rare
    suspect rows (see ``_fast_status``) are parsed a second time into
    VARIANT leaves and checked field by field. The stages are separate
    projections; the optimizer keeps them apart because merging them would
    repeat a parse. Columns: partition, offset, record_ts, value, no_tweet
    (whether the status is 'none'), status and the typed tweet columns. A
    reader of ``no_tweet`` alone parses nothing. Rows are not de-duplicated here.
    """
    typed = log.select(
        "partition", "offset", F.col("timestamp").alias("record_ts"), "value",
        no_tweet(F.col("value")).alias("no_tweet"),
        F.from_json(F.col("value").cast("string"), _typed_schema(),
                    PARSE_OPTIONS).alias("_t"))
    fast = typed.select("*", _fast_status(F.col("value"), F.col("_t"), F.col("no_tweet")).alias("_f"))
    suspect = F.col("_f") == "suspect"
    exact = fast.select("*", F.when(suspect, parse_payload(F.col("value"))).alias("_p"))
    cast = exact.select(
        "*",
        F.try_variant_get(F.col("_p.User"), "$", USER_STRUCT).alias("_u"),
        F.try_variant_get(F.col("_p.HashtagEntities"), "$",
                          "array<variant>").alias("_h"))
    p, u, h = F.col("_p"), F.col("_u"), F.col("_h")
    exact_cols = tweet_columns(p, u, h)
    typed_cols = _typed_columns(F.col("_t"))
    out = [F.when(suspect, e).otherwise(t).alias(n)
           for n, e, t in zip(TYPED_COLUMNS, exact_cols, typed_cols)]
    status = F.when(suspect, payload_status(F.col("value"), p, u, h)).otherwise(F.col("_f"))
    return cast.select("partition", "offset", "record_ts", "value", "no_tweet",
                       status.alias("status"), *out)


def records(log: DataFrame, keep_bad_bytes: bool = False) -> DataFrame:
    """One row per record (partition, offset) with its status and tweet.

    ``keep_bad_bytes`` adds the raw bytes of bad records. The barrier keeps
    filters on ``status`` above the parse, where they don't repeat it.
    """
    rows = classify_rows(once_each(log))
    raw = [F.when(F.col("status") == "bad", F.col("value")).alias("raw_value")] if keep_bad_bytes else []
    return barrier(rows.select("partition", "offset", "status", "record_ts", *TYPED_COLUMNS, *raw))


def decode_skip_corrupt(log: DataFrame) -> DataFrame:
    """Decoded tweets, one row per record; bad records are dropped."""
    return records(log).filter(F.col("status") == "ok").select(*DECODED_COLUMNS)


def decode_tweets_strict(log: DataFrame) -> DataFrame:
    """Decoded tweets; evaluating the result fails on the first bad record.

    The status column itself raises on a bad record, and the only filter
    reads that column, so no predicate reordering can skip the check: any
    action over the result (a count, a write) fails before anything is
    committed.
    """
    rows = records(log)
    checked = F.when(
        rows["status"] == "bad",
        F.raise_error(F.concat(
            F.lit("undecodable tweet record at partition "),
            rows["partition"].cast("string"), F.lit(" offset "),
            rows["offset"].cast("string")))).otherwise(rows["status"])
    return rows.filter(checked == "ok").select(*DECODED_COLUMNS)


def tweet_quarantine(log: DataFrame) -> DataFrame:
    """Records whose payload is bad, with the raw bytes for replay."""
    rows = records(log, keep_bad_bytes=True).filter(F.col("status") == "bad")
    return rows.select("partition", "offset", "record_ts", "raw_value")


def decode_or_default(log: DataFrame) -> DataFrame:
    """One (name, message) pair per record, a default pair when unusable.

    A record keeps its screen name and text when its payload decodes and
    both are non-null; otherwise, for null values, JSON null and bad
    payloads alike, it holds ('', ''). Nothing is dropped and nothing fails.
    """
    rows = records(log)
    usable = ((F.col("status") == "ok") & F.col("screen_name").isNotNull()
              & F.col("text").isNotNull())
    return rows.select(
        "partition", "offset",
        F.when(usable, F.col("screen_name")).otherwise(F.lit("")).alias("name"),
        F.when(usable, F.col("text")).otherwise(F.lit("")).alias("message"))


def raw_values(log: DataFrame) -> DataFrame:
    """Payloads as text; ill-formed UTF-8 becomes U+FFFD, nothing else changes."""
    return once_each(log).select("partition", "offset", F.make_valid_utf8(F.col("value")).alias("value_text"))


def barrier(df: DataFrame) -> DataFrame:
    """Re-emit every row through a generator so later filters stay above it.

    Predicates over a generator's output are never pushed below it, so the
    parse is not repeated inside a filter.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
