"""Token ids of whole texts with the tokenizers library, each distinct word encoded once.

Valid for tokenizers whose rules never join text across white space and give
white space itself no token, such as the BPE vocabularies with word ends: the
ids of a text are then those of its words in a row.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from .words import split_words, take_ragged

KNOWN_WORDS = 500_000
ENCODED_AT_ONCE = 20_000


class TextEncoder:
    """Encodes batches of texts; words seen repeatedly stay known between batches."""

    def __init__(self, tokenizer_path: str):
        # A task has one core; the library would otherwise start a thread for each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths, parts = [], []
        for at in range(0, len(words), ENCODED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                words[at:at + ENCODED_AT_ONCE], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return (np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths]))]),
                np.concatenate([np.zeros(0, np.uint32), *parts]))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ids of the texts; ``end_id`` follows each text. A null text counts as empty."""
        words = split_words(texts)
        vocabulary = words.vocabulary.to_pylist()
        places = np.fromiter((self.known.get(w, -1) for w in vocabulary), np.int64, len(vocabulary))
        new = np.flatnonzero(places < 0)
        starts, ids = self._encode_words([vocabulary[i] for i in new])
        places[new] = len(self.starts) - 1 + np.arange(len(new))
        all_starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        all_ids = np.concatenate([self.ids, ids])
        self._remember(vocabulary, new, np.bincount(words.codes, minlength=len(vocabulary)), starts, ids)

        by_word, values = take_ragged(all_starts, all_ids, places[words.codes])
        by_text = by_word[words.starts]
        if end_id is None:
            return by_text, values
        return by_text + np.arange(len(by_text)), np.insert(values, by_text[1:], end_id)

    def _remember(self, vocabulary, new, counts, starts, ids) -> None:
        repeated = np.flatnonzero(counts[new] > 1)
        if len(self.known) + len(repeated) > KNOWN_WORDS:
            self._forget()
        kept_starts, kept_ids = take_ragged(starts, ids, repeated)
        first = len(self.starts) - 1
        self.known.update((vocabulary[i], first + n) for n, i in enumerate(new[repeated]))
        self.starts = np.concatenate([self.starts, self.starts[-1] + kept_starts[1:]])
        self.ids = np.concatenate([self.ids, kept_ids])


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; tasks on one worker share it."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = TextEncoder(tokenizer_path)
    return _encoders[tokenizer_path]


def word_bpe_path(tokenizer_dir: str | None = None) -> str:
    """Path of the word BPE vocabulary in ``tokenizer_dir``, by default that of TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
