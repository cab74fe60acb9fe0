"""Line and near-duplicate removal against plain readings of their definitions."""

from __future__ import annotations

import random
from itertools import combinations

from starmart.llm import near_duplicates
from starmart.llm.components import connected_components
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_duplicates import groups_in_tile, near_duplicate_groups, shingle_hashes


def repeated(docs: dict[int, str], least: int) -> dict[int, list[str]]:
    """The lines with words that stay, found by comparing every run of lines."""
    known, gone, worded = set(), set(), {}
    for i in sorted(docs):
        lines = worded[i] = [(k, x) for k, x in enumerate(docs[i].split("\n")) if x.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a : b + 1])
                if sum(len(x.split()) for x in run) >= least:
                    if run in known:
                        gone |= {(i, k) for k, _ in lines[a : b + 1]}
                    known.add(run)
    return {i: [x for k, x in lines if (i, k) not in gone] for i, lines in worded.items()}


def test_repeated_runs_of_lines(spark):
    draw = random.Random(1)
    pool = ["a b c", "d e", "f", "", "g h i j k l", "m n", "  ", "o p q"]
    docs = {i: "\n".join(draw.choices([*pool, f"u{draw.randint(0, 30)} v"], k=draw.randint(1, 12))) for i in range(150)}
    found = remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), min_words=6).collect()
    assert {r.doc_id: [x for x in r.text.split("\n") if x.split()] for r in found} == repeated(docs, 6)


def test_odd_rows_of_line_dedup(spark):
    run = "x " * 60
    rows = [(None, run), (None, run), (1, None), (2, ""), (3, run), (3, run), (4, "other\n" + run)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted(((r.doc_id or 0, r.text) for r in found), key=str)
    assert texts == sorted([(0, ""), (0, ""), (1, None), (2, ""), (3, run), (3, run), (4, "other")], key=str)


def groups(docs: dict[int, str], words: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    rows: dict[int, str | None] = {9001: None, 9002: "", 9003: " \n", 9004: ""}
    for _ in range(30):
        base = draw.choices([f"W{i}" for i in range(60)], k=draw.choice([1, 3, 4, 6, 20, 90, 200]))
        for copy in range(draw.choice([1, 2, 5, 30])):
            text = list(base)
            for _ in range(draw.choice([0, 1, 2, 3])):
                text[draw.randrange(len(text))] = f"W{draw.randrange(60)}"
            rows[3 * len(rows) + 1] = draw.choice([" ", "\n"]).join(text).lower() if copy % 2 else " ".join(text)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = near_duplicate_groups(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_tiles_and_components(spark):
    text = [f"w{i}" for i in range(300)]
    sets = [shingle_hashes(" ".join(text[i : i + 200]), 5) for i in range(0, 60, 4)]  # each is like the next ones only
    assert len(set(groups_in_tile(sets, 80))) == 1
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50}


def test_chains_of_lists_are_not_compared_as_one(spark, monkeypatch):
    lists = spark.createDataFrame([(i + k, i) for i in range(40) for k in (0, 1)] + [(100, 90), (101, 90)], "node long, value long")
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 7)
    blocks: dict[int, set[int]] = {}
    for r in near_duplicates.blocks_of(lists).collect():
        blocks.setdefault(r.block, set()).add(r.node)
    assert max(map(len, blocks.values())) <= 3
    assert all(any({i, i + 1} <= b for b in blocks.values()) for i in [*range(40), 100])
