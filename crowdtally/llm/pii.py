"""Personal data in texts: fixed kinds by pattern, further identifiers by their context.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern. They are the seeds for finding identifiers of no known shape: the two
words before an entity make a context, whatever the entity looks like, and a
context in which nearly all entities and identifier-like tokens are known is
trusted, so that its other tokens count as entities too. These lead to further
contexts, until no more are trusted.

All steps are DataFrame functions. Texts are read once; what is shuffled are
the counts of contexts and the few tokens that look like identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, stored

KINDS = ("email", "ip", "card", "phone")
FOUND_KIND = "id"
# A trusted context has so many distinct known entities at least, and so large a share of all its tokens.
LEAST_KNOWN, LEAST_SHARE = 5, 0.9

# A run of characters is tried from its first one only, or from where the last
# match ended: no later start could match if that one fails. Possessive
# repetition (++) keeps long runs from piling up states.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Runs of letters, digits and joining marks that hold a digit, or a mark between letters.
# Most runs are plain words, which one look at their letters rules out. Letters are \p{Alpha}, a
# table lookup; a class put together from negated ones takes several times as long.
IDENTIFIER = r"(?<![\w.+@/-])(?=[.+@/-]*+\p{Alpha}*+(?:[\d_]|[.+@/-]++\w))[\w.+@/-]*\w"
# The last two words before a place, or the only one; marks right before it count as a word or its end.
CONTEXT = r"(?:^|\s)((?:\S+\s+)?\S+)\s*$"
CONTEXT_CHARS = 60
# Matches are gathered in lists of so many pieces, as each addition to a list copies it.
CHUNK = 128

KEY = ["doc_id", "version"]
SPAN = "array<struct<start:int,kind:int,end:int>>"
PLACED = "array<struct<start:int,kind:int,end:int,token:string,context:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number of at most 19 digits is right."""
    def value(at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return F.when(at % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, at: total + value(at)) % 10 == 0


VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda found: F.length(_digits(found)).between(14, 19) & _luhn(_digits(found)),
    "phone": lambda found: F.length(_digits(found)).between(10, 15),
}


def _matches(text: Column, pattern: str, kind: int, valid=lambda found: F.lit(True)) -> Column:
    """An array with the place, text and context of every valid match.

    The pieces between matches and the matches themselves alternate, so their
    lengths give the places, in characters. The end of what was passed is
    carried along, as a context can reach back over earlier matches.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("passed"), F.expr(f"cast(array() as array<{PLACED}>)").alias("made"))

    def last(*parts: Column) -> Column:
        return F.substring(F.concat(*parts), -CONTEXT_CHARS, CONTEXT_CHARS)

    def add(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece["before"])
        end = start + F.length(piece["found"])
        before = last(state.passed, piece["before"])
        context = F.lower(F.regexp_replace(F.regexp_extract(before, CONTEXT, 1), r"\s+", " "))
        made = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        piece["found"].alias("token"), context.alias("context"))
        return F.struct(F.coalesce(end, start).alias("at"), last(before, F.coalesce(piece["found"], F.lit(""))).alias("passed"),
                        F.when(piece["found"].isNotNull() & valid(piece["found"]), F.array_append(state.made, made)).otherwise(
                            state.made).cast(PLACED).alias("made"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        start = F.struct(state.at.alias("at"), state.passed.alias("passed"), F.expr(f"cast(array() as {PLACED})").alias("made"))
        return F.aggregate(chunk, start, add, lambda done: F.struct(
            done.at.alias("at"), done.passed.alias("passed"),
            F.array_append(state.made, done.made).cast(f"array<{PLACED}>").alias("made")))

    # What a lambda names is evaluated once, so the pieces are passed in as an element.
    chunks = F.flatten(F.transform(F.array(pieces), lambda every: F.transform(
        F.sequence(F.lit(1), F.size(every), F.lit(CHUNK)), lambda at: F.slice(every, at, CHUNK))))
    return F.aggregate(chunks, empty, add_chunk, lambda state: F.flatten(state.made))


def _named(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, FOUND_KIND)))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))))


def find_entities(docs: DataFrame, *carry: str) -> DataFrame:
    """Columns ``carry`` of ``docs``, ``known``, what ``text`` holds of the fixed kinds, and ``tokens``, what looks like an identifier."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.expr(f"cast(array() as {PLACED})")
    number = text.rlike("[0-9]")
    wanted = {"email": (F.contains(text, F.lit("@")), EMAIL), "ip": (number, IP), "card": (number, CARD),
              "phone": (F.contains(text, F.lit("+")), PHONE)}
    kinds = [F.when(possible, _matches(text, pattern, KINDS.index(kind), VALID[kind])).otherwise(none)
             for kind, (possible, pattern) in wanted.items()]
    return docs.select(*carry, F.array_sort(F.concat(*kinds)).alias("known"), _matches(text, IDENTIFIER, len(KINDS)).alias("tokens"))


def discover(tokens: DataFrame) -> DataFrame:
    """The contexts to trust, from rows (context, token, known).

    Contexts and tokens form a graph. In each round, a context is scored by
    the share of its distinct tokens that are known, and the tokens of trusted
    contexts become known. Known tokens only grow in number, so the rounds end
    when no context is added.
    """
    edges = stored(tokens.filter("context != ''").groupBy("context", "token").agg(F.max("known").alias("known")), "contexts")
    scored, n_trusted = edges, 0
    while True:
        trusted = stored(scored.groupBy("context").agg(
            F.count_if("known").alias("n_known"), F.count("*").alias("n")).filter(
            (F.col("n_known") >= LEAST_KNOWN) & (F.col("n_known") >= LEAST_SHARE * F.col("n"))).select("context"), "trusted")
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            return trusted
        reached = stored(edges.join(trusted, "context").select("token").distinct(), "reached").withColumn("reached", F.lit(True))
        scored = edges.join(reached, "token", "left").select(
            "context", "token", (F.col("known") | F.col("reached").isNotNull()).alias("known"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``base`` and ``spans``, arrays of (start, kind, end).

    Places count characters, from 0, and end is exclusive. ``spans`` holds the
    base spans and those of identifiers known by their context, which never
    overlap base ones. Null and empty texts have none. Repeated rows have equal
    results; other columns are ignored; an empty table gives no rows.
    """
    return _find(docs).select("doc_id", "base", "spans")


def _find(docs: DataFrame) -> DataFrame:
    """As above, with ``version``, which tells different texts of one doc_id apart."""
    entities = stored(find_entities(docs.withColumn("version", F.xxhash64("text")), *KEY).withColumn(
        "base", F.transform("known", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))), "entities")
    known = entities.select(*KEY, F.explode("known").alias("t")).select(*KEY, "t.*", F.lit(True).alias("known"))
    other = entities.select(*KEY, "base", F.explode("tokens").alias("t")).filter(
        ~F.exists("base", lambda s: (s.start < F.col("t.end")) & (s.end > F.col("t.start")))).select(
        *KEY, "t.*", F.lit(False).alias("known"))
    trusted = discover(known.unionByName(other))
    added = other.join(trusted, "context").groupBy(*KEY).agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    return entities.join(stored(added, "added"), KEY, "left").select(*KEY, "base", F.array_sort(F.concat(
        "base", F.coalesce("added", F.expr(f"cast(array() as {SPAN})")))).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the name of its kind, as in ``[EMAIL]``, in place of each entity in ``text``.

    Of entities that overlap, the first gives the name. All rows and columns are kept; null texts stay null.
    """
    found = _find(docs).filter(F.size("spans") > 0).dropDuplicates(KEY).select(
        F.col("doc_id").alias("#id"), F.col("version").alias("#version"), F.col("spans").alias("#spans"))
    joined = docs.withColumn("#text", F.xxhash64("text")).join(
        found, (F.col("doc_id") == F.col("#id")) & (F.col("#text") == F.col("#version")), "left")
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in (*KINDS, FOUND_KIND)))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    masked = F.aggregate("#spans", start, lambda state, s: F.when(s.start >= state.at, F.struct(
        s.end.alias("at"), F.concat(state.parts, F.array(
            F.substring(F.col("text"), state.at + 1, s.start - state.at), F.element_at(names, s.kind + 1))).alias("parts"))).otherwise(
        F.struct(F.greatest(s.end, state.at).alias("at"), state.parts.alias("parts"))),
        lambda state: F.concat(F.array_join(state.parts, ""), F.substring(F.col("text"), state.at + 1, F.length("text"))))
    return joined.select(*(F.coalesce(masked, "text").alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents: counts by kind, and the places of all."""
    found = find_personal_data(documents(spark, folder)).withColumn("kinds", F.col("base.kind"))
    return found.select(
        "doc_id", *((F.size("kinds") - F.size(F.array_remove("kinds", n))).cast("long").alias(f"n_{kind}")
                    for n, kind in enumerate(KINDS)),
        F.sha2(_named(F.col("base")), 256).alias("base_sha256"), _named(F.col("spans")).alias("spans"))
