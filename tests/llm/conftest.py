from __future__ import annotations

import os

import pytest

from crowdtally.llm.encoding import word_bpe_path

# Rows made up for the tests: nulls, empty and odd white space, repeated rows,
# special tokens in the text, combining marks, one very long word and text.
ODD_TEXTS = [
    None, "", " \t\n\x0b\x0c\r ", "one", "one", "Don't stop, it's 42 km! Ok",
    "a<|endoftext|>b <|startoftext|>", "été İI ΣΣ οδος", "\U0001f600‍\U0001f525 中文",
    "x" * 5000, "ab " * 9000, "line one\nline one\n\nline two | # $ %\n", "the cat sat on the cat sat on the mat " * 12,
    "\u0000 \u001c \u0085 end", "'s 't's'S",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Doc ids in no order, over several partitions, beside columns that clash with those of the operators."""
    rows = [((7 * n) % len(ODD_TEXTS), text, "x", n) for n, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, n_words string, part int").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_path():
    return word_bpe_path()


@pytest.fixture(scope="session")
def reference_ids(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
