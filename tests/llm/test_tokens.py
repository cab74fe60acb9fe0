"""Token counts, ids and round trips against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from starmart.llm.bpe_codec import decode, encode
from starmart.llm.token_counts import with_token_counts

PIECES = [*"aabs tre'!  \n\n\t9<|>é漢字的 ", "<|endoftext|>", "'s", "'ll", "  ", "the", " and", "😀"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_texts() -> list[str | None]:
    draw = random.Random(1)
    mixed = ["".join(draw.choices(PIECES, k=draw.randint(1, 150))) for _ in range(400)]
    return [None, "", " ", "a" * 5000, "漢" * 700, "no blanks:" + "x1!" * 900, mixed[0], mixed[0], *mixed]


def test_counts_and_ids_equal_the_tokenizer(spark, tokenizer):
    texts = made_up_texts()
    # A column named like the result is replaced; short parts make most texts go through joined halves.
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in with_token_counts(docs).collect()} == {i: len(w) for i, w in want.items()}
    for part in (7, 64, 1 << 16):
        found = decode(encode(docs, part_chars=part)).collect()
        assert {r.doc_id: r.token_ids for r in found} == want
        assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in enumerate(texts)}


def test_unknown_ids_and_empty_tables(spark):
    assert decode(spark.createDataFrame([([72, None, 999999999],), (None,)], "token_ids array<int>")).select("decoded").collect() == [("i",), ("",)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(none)).count() == with_token_counts(none).count() == 0
