"""The mixing stage of the corpus pipeline draws by the tokens that texts really have."""

from __future__ import annotations

import corpus_pipeline
from starmart.llm.token_counts import with_token_counts


def test_drawn_tokens_meet_the_share(spark):
    rows = [(i, "#%" * 100 if i % 2 else " information" * 17, "en", "web") for i in range(200)]  # as many bytes, but not tokens
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    tokens = lambda df: [r.n_tokens for r in with_token_counts(df).collect()]
    every, drawn = tokens(docs), tokens(corpus_pipeline.mix_sources(spark, docs, ""))
    assert 0.8 * sum(every) <= sum(drawn) < 0.8 * sum(every) + max(every)
