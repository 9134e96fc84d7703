"""Preparing a corpus for training: the stages from raw documents to packed sequences.

Each stage reads all documents that the one before it kept, as a table of its
own, so a job that fails can go on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.encoding import word_bpe_path
from crowdtally.llm.line_windows import remove_repeated_lines
from crowdtally.llm.packing import pack_documents
from crowdtally.llm.pii import mask_personal_data
from crowdtally.llm.quality import keep_good
from crowdtally.llm.setsketch import near_duplicates
from crowdtally.llm.tables import documents, stored


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` set anew if it is one of them."""
    return docs.select(*(F.length("text").cast(docs.schema[name].dataType).alias(name) if name == "n_chars" else name
                         for name in columns))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines and more that an earlier document has."""
    return _with_length(remove_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def mask_entities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the names of their kinds in place of personal data."""
    return _with_length(mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents' tokens to training sequences."""
    return pack_documents(docs, word_bpe_path())


STAGES = [
    ("quality_rules", keep_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_entities),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
