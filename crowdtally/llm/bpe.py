"""Byte-pair encoding from a vocabulary file, with frequent words kept in a transducer.

The lexicon is a minimal acyclic transducer: an automaton over the bytes of
words whose equal endings share states and whose arcs carry the words' token
ids, as early as they are certain. It is written once and mapped into memory
by every task. Words it doesn't know are merged by the vocabulary's rules,
exactly, all words of a batch side by side.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.session import job_folder

from .encoding import TextEncoder, word_bpe_path
from .tables import documents, map_file, stored
from .words import bounded, split_words, take_ragged

LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 100
LONG_WORD = 500
# Text encoded at a time: its tokens are held as numbers, as digits and as text.
TEXT_BYTES = 8 * 1024 * 1024
NO_RANK = np.int64(1) << 40
ARC = np.dtype([("key", "<i8"), ("target", "<i4"), ("out", "<i4"), ("size", "<i4")])
FINAL = np.dtype([("out", "<i4"), ("size", "<i4")])
# In lower-case printable ASCII, what the vocabulary's split pattern finds.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
# Byte-level vocabularies write printable bytes as themselves and the others as code points from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = [chr(b) if b in PRINTABLE else chr(256 + sum(c not in PRINTABLE for c in range(b))) for b in range(256)]


def compile_lexicon(entries: dict[bytes, tuple[int, ...]], folder: str) -> None:
    """Write the transducer from words to their ids into a folder."""
    words = sorted(entries)
    states: dict[tuple, int] = {}

    def build(low: int, high: int, depth: int) -> tuple[tuple[int, ...], int]:
        """The ids that all words from low to high begin with, and the state that gives the rest."""
        final, arcs = None, []
        if len(words[low]) == depth:
            final, low = entries[words[low]], low + 1
        while low < high:
            byte, end = words[low][depth], low + 1
            while end < high and words[end][depth] == byte:
                end += 1
            arcs.append((byte, *build(low, end, depth + 1)))
            low = end
        common = tuple(commonprefix([out for _, out, _ in arcs] + [final] * (final is not None)))
        cut = len(common)
        key = (None if final is None else final[cut:], tuple((byte, out[cut:], state) for byte, out, state in arcs))
        return common, states.setdefault(key, len(states))

    prefix, start = build(0, len(words), 0) if words else ((), 0)
    pool: list[int] = []

    def pooled(ids: tuple[int, ...]) -> tuple[int, int]:
        pool.extend(ids)
        return len(pool) - len(ids), len(ids)

    arcs = np.array(sorted((state * 256 + byte, target, *pooled(out))
                           for (_, own), state in states.items() for byte, out, target in own), ARC)
    finals = np.array([(0, -1) if final is None else pooled(final) for final, _ in states] or [(0, -1)], FINAL)
    head = np.array([start, *pooled(prefix)], "<i4")
    filesystem, path = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    for name, array in (("arcs", arcs), ("finals", finals), ("head", head), ("ids", np.array(pool, "<u4"))):
        with filesystem.open_output_stream(f"{path}/{name}") as out:
            out.write(array.tobytes())


class Lexicon:
    """A compiled transducer, mapped into memory."""

    def __init__(self, folder: str):
        self.arcs, self.finals = map_file(folder, "arcs", ARC), map_file(folder, "finals", FINAL)
        self.head, self.ids = map_file(folder, "head", "<i4"), map_file(folder, "ids", "<u4")
        self.keys = np.ascontiguousarray(self.arcs["key"])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are known; starts and ids of all, none for unknown ones."""
        n = len(words)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + n + 1]
        content = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        lengths, known = np.diff(offsets), np.zeros(n, bool)
        active, state = np.arange(n), np.full(n, self.head[0], np.int64)
        seen = [(active, np.full(n, self.head[1]), np.full(n, self.head[2]))]
        depth = 0
        while len(active):
            ended = lengths[active] == depth
            last = self.finals[state[ended]]
            known[active[ended]] = last["size"] >= 0
            seen.append((active[ended], last["out"], last["size"]))
            active, state = active[~ended], state[~ended]
            if not len(self.keys):
                break
            key = state * 256 + content[offsets[active] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            active, arcs = active[found], self.arcs[at[found]]
            state = arcs["target"].astype(np.int64)
            seen.append((active, arcs["out"], arcs["size"]))
            depth += 1
        word, out, size = (np.concatenate(part).astype(np.int64) for part in zip(*seen))
        given = known[word] & (size > 0)
        order = np.flatnonzero(given)[np.argsort(word[given], kind="stable")]
        word, out, size = word[order], out[order], size[order]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(out - ends + size, size) + np.arange(total)]
        return known, np.concatenate([[0], np.cumsum(np.bincount(word, size, n).astype(np.int64))]), ids


class MergeRules:
    """The vocabulary's merges, applied to many parts of words at once."""

    def __init__(self, model: dict):
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.byte = np.array([vocabulary[c] for c in BYTE_CHARS], np.int64)
        self.last_byte = np.array([vocabulary[c + end] for c in BYTE_CHARS], np.int64)
        rules = {vocabulary[a] << 32 | vocabulary[b]: (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.keys = np.array(sorted(rules), np.int64)
        self.ranks, self.merged = np.array([rules[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T

    def _rules(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK), self.merged[at]

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ids of the parts: of all pairs, the first of the lowest rank merges, until none can."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        symbols = self.byte[np.frombuffer(b"".join(parts), np.uint8)]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.last_byte[np.frombuffer(b"".join(p[-1:] for p in parts), np.uint8)]
        owner, done = np.repeat(np.arange(len(parts)), sizes), []
        for part in np.flatnonzero(sizes > LONG_WORD):
            ids = self._merge_long(symbols[ends[part] - sizes[part]:ends[part]])
            done.append((np.full(len(ids), part), ids))
        short = sizes[owner] <= LONG_WORD
        owner, symbols = owner[short], symbols[short]
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rules(symbols[inner], symbols[inner + 1])[0]
        while len(owner):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            # The lowest rank, then the lowest place, in one number.
            least = np.minimum.reduceat(rank * LONG_WORD + np.arange(len(rank)) - np.repeat(
                first, np.diff(np.append(first, len(owner)))), first)
            going = least < NO_RANK * LONG_WORD
            stays = np.repeat(going, np.diff(np.append(first, len(owner))))
            done.append((owner[~stays], symbols[~stays]))
            at = (first + least % LONG_WORD)[going]
            symbols[at] = self._rules(symbols[at], symbols[at + 1])[1]
            stays[at + 1] = False
            changed = np.zeros(len(owner), bool)
            changed[at] = True
            owner, symbols, rank, changed = owner[stays], symbols[stays], rank[stays], np.flatnonzero(changed[stays])
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(owner)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self._rules(symbols[changed], symbols[changed + 1])[0]
        owner, ids = (np.concatenate(part) for part in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        return (np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(parts)))]),
                ids[np.argsort(owner, kind="stable")])

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one very long part, in time that grows little faster than its length."""
        ids = symbols.tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rules = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (rule := rules.get(ids[at] << 32 | ids[after[at]])):
                heapq.heappush(queue, (rule[0], at, ids[at], ids[after[at]]))

        for at in range(len(ids)):
            offer(at)
        while queue:
            _, at, left, right = heapq.heappop(queue)
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue
            ids[at], ids[gone], after[at] = rules[left << 32 | right][1], -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([i for i in ids if i >= 0], np.int64)


class LexiconEncoder(TextEncoder):
    """Encodes texts with a lexicon and the merge rules instead of the library's model."""

    def __init__(self, tokenizer_path: str, lexicon: str | None = None):
        super().__init__(tokenizer_path)
        model = json.loads(self.tokenizer.to_str())["model"]
        self.rules, self.lexicon = MergeRules(model), Lexicon(lexicon) if lexicon else None
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.splitter = re.compile("|".join(f"({re.escape(c)})" for c in self.added) or "(?!)")
        self.byte_of = {c: b for b, c in enumerate(BYTE_CHARS)}
        top = max(self.tokenizer.get_vocab_size(), *self.added.values(), 0) + 1
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(top)], pa.string())

    def _parts(self, word: str) -> list[bytes | int]:
        """What the merge rules apply to, after the vocabulary's normalisation; ids of special tokens stand for themselves."""
        if word.isascii() and word.isprintable() and "<|" not in word:
            return [part.encode() for part in ASCII_PARTS.findall(word.lower())]
        if word.isalpha() and max(word) < "ɐ" and "İ" not in word:
            return [word.lower().encode()]
        found: list[bytes | int] = []
        for piece in filter(None, self.splitter.split(word)):
            if piece in self.added:
                found.append(self.added[piece])
            else:
                plain = self.tokenizer.normalizer.normalize_str(piece)
                found += [bytes(map(self.byte_of.__getitem__, part))
                          for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return found

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known, starts, ids = (self.lexicon.look_up(pa.array(words, pa.string())) if self.lexicon else
                              (np.zeros(len(words), bool), np.zeros(len(words) + 1, np.int64), np.zeros(0, np.uint32)))
        new = np.flatnonzero(~known)
        parts = [self._parts(words[i]) for i in new]
        flat = [part for own in parts for part in own]
        special = np.array([isinstance(part, int) for part in flat], bool)
        by_part, merged = self.rules.merge([part for part in flat if isinstance(part, bytes)])
        lengths = np.ones(len(flat), np.int64)
        lengths[~special] = np.diff(by_part)
        values = np.empty(lengths.sum(), np.uint32)
        fixed = np.repeat(special, lengths)
        values[fixed], values[~fixed] = [part for part in flat if isinstance(part, int)], merged
        ends = np.concatenate([[0], np.cumsum(lengths)])
        new_starts = ends[np.concatenate([[0], np.cumsum([len(own) for own in parts], dtype=np.int64)])]

        place = np.arange(len(words))
        place[new] = len(words) + np.arange(len(new))
        return take_ragged(np.concatenate([starts, starts[-1] + new_starts[1:]]), np.concatenate([ids, values]), place)

    def decode(self, starts: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts of lists of ids: their tokens joined by blanks, as for a vocabulary without a decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(starts.astype(np.int32), self.tokens.take(pa.array(ids))), " ")


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = split_words(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "word": words.vocabulary, "n": np.bincount(words.codes, minlength=len(words.vocabulary))})

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, size: int) -> DataFrame:
    """The most frequent words of all documents, ``size`` at most; words of about equal frequency are in or out together."""
    counts = stored(count_words(docs).filter(f"n > 1 and octet_length(word) between 1 and {LEXICON_WORD_BYTES}"), "words")
    # Steps of a twentieth of a doubling, so there are few of them however large the counts.
    step = F.floor(F.log2("n") * 20)
    taken, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > size:
            break
        least = row["step"]
    return counts.filter(step >= F.lit(least)).select("word")


def build_lexicon(docs: DataFrame, tokenizer_path: str, folder: str, size: int = LEXICON_WORDS) -> None:
    """Compile up to ``size`` of the most frequent words of all documents, with their ids, into ``folder``.

    Size bounds what comes to the driver. Other words are encoded as exactly, only slower.
    """
    words = [row.word for row in frequent_words(docs, size).collect()]
    starts, ids = LexiconEncoder(tokenizer_path)._encode_words(words)
    compile_lexicon({word.encode(): tuple(ids[a:b].tolist()) for word, a, b in zip(words, starts[:-1], starts[1:])}, folder)


_encoders: dict[tuple[str, str], LexiconEncoder] = {}


def encode_and_decode(docs: DataFrame, tokenizer_path: str, lexicon: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens, and sha256 digests of its ids and of the text decoded from them.

    A null text counts as empty and has no tokens. Repeated rows are encoded
    each; other columns are ignored; an empty table gives no rows.
    """

    def digest(texts: pa.Array) -> list[str]:
        return [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts.cast(pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoders.get((tokenizer_path, lexicon)) or _encoders.setdefault(
            (tokenizer_path, lexicon), LexiconEncoder(tokenizer_path, lexicon))
        numbers = pa.array(map(str, range(len(own.tokens))), pa.string())
        for batch in bounded(batches, limit=TEXT_BYTES):
            starts, ids = own.encode(batch["text"])
            listed = pa.ListArray.from_arrays(starts.astype(np.int32), numbers.take(pa.array(ids)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": np.diff(starts),
                "ids_sha256": digest(pc.binary_join(listed, " ")), "decoded_sha256": digest(own.decode(starts, ids))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_and_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a lexicon of their frequent words, and decode them again."""
    docs, lexicon = documents(spark, folder), job_folder(spark, "lexicon")
    build_lexicon(docs, word_bpe_path(), lexicon)
    return encode_and_decode(docs, word_bpe_path(), lexicon)
