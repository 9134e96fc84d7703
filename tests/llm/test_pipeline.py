"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
from crowdtally.llm.tables import documents


def test_stages_keep_their_columns_and_clean_documents(spark, small_tables):
    docs = documents(spark, small_tables)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small_tables)
        assert after.schema.simpleString() == docs.schema.simpleString()
        assert 0.6 * kept.count() < after.count() <= kept.count()
        kept = after
    packed = corpus_pipeline.run(spark, small_tables)
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").count() == 0
