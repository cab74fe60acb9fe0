"""Search, similarity joins and token alignment against plain readings of their definitions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import shingle_join, term_search, token_alignment
from starmart.llm.shingle_join import shingle_groups
from starmart.llm.term_search import search
from starmart.llm.token_alignment import align_tokens, with_link_counts
from starmart.llm.vocabulary import printable_bytes


def ranking(docs: dict[int, str | None], items: list[tuple[int, str | None]], top: int) -> list[tuple]:
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = {i: Counter(fold(t)) for i, t in docs.items()}
    n, total = sum(bool(c) for c in held.values()), sum(map(Counter.total, held.values()))
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 25 + 75 * c.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in fold(text) if c[t])
            scores += [(-score, i)] if score else []
        found += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:top])]
    return sorted(found)


def test_search_equals_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(term_search, "BLOCK_DOCS", 40)
    draw = random.Random(3)
    words = [f"{a}{i}" for i in range(60) for a in ("w", "É", "漢")]
    text = lambda k: draw.choice([" ", ", ", "\n_"]).join(draw.choices(words, weights=[1000 // (i + 1) for i in range(len(words))], k=k))
    docs: dict[int, str | None] = {3 * i - 50: text(draw.choice([1, 3, 30, 300])) for i in range(400)} | {9001: None, 9002: "", 9003: " .,!", 9004: "W0 w0 É1"}
    docs |= {9100 + i: docs[-50] for i in range(30)}
    items = [(i, text(draw.choice([1, 4, 20]))) for i in range(25)] + [(70, None), (71, "never seen"), (72, "w0 W0 w0")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], "doc_id long, text string, terms string, item long")
    asked = spark.createDataFrame(items, "item_id long, text string")
    for top, chars in ((10, 1 << 20), (3, 150)):
        monkeypatch.setattr(term_search, "BUNDLE_CHARS", chars)
        assert sorted(map(tuple, search(table, asked, top=top).collect())) == ranking(docs, items, top)
    assert search(table.limit(0), asked).count() == search(table, asked.limit(0)).count() == 0


def groups(docs: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_shingle_groups_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(8)
    rows: dict[int, str | None] = {9001: None, 9002: "", 9003: " \n", 9004: ""}
    passage = [f"p{i}" for i in range(12)]
    for _ in range(35):
        base = draw.choices([f"W{i}" for i in range(80)], k=draw.choice([1, 3, 4, 6, 20, 60, 150]))
        for copy in range(draw.choice([1, 2, 5, 40])):
            text = list(base)
            for _ in range(draw.choice([0, 1, 2, 3])):
                text[draw.randrange(len(text))] = f"W{draw.randrange(80)}"
            rows[3 * len(rows) + 1] = " ".join(text + passage * (copy % 3 == 2)).lower() if copy % 2 else "\t".join(text)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows.items()], "doc_id long, text string, node int, hub string")
    for percent in (85, 60):
        found = shingle_groups(docs, words=4, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, 4, percent)
    monkeypatch.setattr(shingle_join, "TILE_DOCS", 7)  # large groups are compared in several tiles
    found = shingle_groups(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, 4, 85)
    assert shingle_groups(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_in_shingle_groups(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (None, "only here"), (4, text), (4, text), (4, "another text"), (7, text + " end"), (9, "another text")]
    found = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4), (4, 4), (7, 4), (9, 4)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def aligned_whole(text: str | None, bpe: Tokenizer, pieces: SentencePieceProcessor) -> tuple[list[list[list[int]]], list[tuple[int, int]]]:
    """Groups and links from the ends of all tokens of the whole text."""
    if not text:
        return [], []
    as_byte = printable_bytes()
    a, b = bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_bytes = [bytes(as_byte[c] for c in bpe.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    spans = lambda tokens: [(e - len(t), e) for t, e in zip(tokens, [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))])]
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    found = [[[i for i, (s, e) in zip(ids, at) if low <= s and e <= high] for ids, at in ((a, a_spans), (b, b_spans))] for low, high in zip([0, *ends], ends)]
    return found, [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]


def test_alignment_equals_that_of_whole_texts(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "COUNTS", 300)  # so that counts are looked up in several shares
    draw = random.Random(2)
    parts = [*"aabs tre'!  \n\n\t\r9<|>é漢字的 ", "<|endoftext|>", "</s>", "'s", "  ", "the", " and", "😀", ";\r\n", "▁", "　", "\xa0", "ﬁ", "́", "über", "<0x41>"]
    texts: list[str | None] = [None, "", " ", "  ", "\n", "a" * 300, "漢" * 90, "x;\r\n y", "\rx", " \ry"]
    texts += ["".join(draw.choices([p for p in parts if p != "▁" or i % 9 == 0], k=draw.randint(1, 90))) for i in range(250)]
    texts += texts[20:30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    want = [aligned_whole(t, *tokenizers) for t in texts]
    count = Counter(link for _, links in want for link in set(links))
    most: dict[int, int] = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    found = with_link_counts(align_tokens(docs).checkpoint()).collect()
    assert len(found) == len(texts)
    for r in found:
        groups_, links = want[r.doc_id]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups_), repr(texts[r.doc_id])
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups_), sum(len(b) for _, b in groups_))
        assert (r.n_groups, r.n_links) == (len(groups_), len(links))
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links))
    assert with_link_counts(align_tokens(docs.limit(0))).count() == 0
