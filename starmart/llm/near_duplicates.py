"""Groups of near-duplicate documents from bottom-k sketches of their word shingles.

A sketch holds the least hashes of a document's shingles under one hash function. Inverted lists of the retained hashes bring
documents with overlapping sketches together, the sketches of two documents estimate their similarity, and what passes is
verified on the full sets.

Documents with equal sets are one from the start. Very common hashes are never followed: similar documents share at least half
of their sketches, so each needs to be listed only under its rarer half. The lists join documents into blocks. Where chains of
lists make a block too large for a task, only documents that meet in lists of one head are compared, in several tiles if these
are still many. Within a tile, only documents outside the largest group found so far are compared
with the others, so a large group of copies takes few comparisons and gives few links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, rank

SKETCH = 64
# The least share of equal values in two sketches. For similar documents (0.8), the chance of less is about one in 10^8.
OVERLAP = 0.5
TILE_DOCS = 1500
ODD = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and their inverses."""
    inverse = np.uint64(pow(int(ODD), -1, 2**64))
    up = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))
    return up(ODD), up(inverse)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(32))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """The distinct 64-bit hashes of a text's word shingles in ascending order, with A-Z as a-z.

    A text with fewer words is one shingle, and one without words has none.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(1 << max(16, int(len(data)).bit_length()))
    # A word's hash is the sum of its bytes' values times the powers of their places, taken from running sums.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * up[: len(data)], dtype=np.uint64)])
    word = mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    width = min(words, len(word))
    hashes = np.full(len(word) - width + 1, width, np.uint64)
    for i in range(width):
        hashes = mixed(hashes * ODD + word[i : len(word) - width + 1 + i])
    return np.unique(hashes)


def sketches(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Per row: the id, the number of shingles, a key that only equal sets share, and the sketch."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_hashes(t or "", words) for t in rows["_text"]]
            order = [np.arange(len(s), dtype=np.uint64) for s in sets]
            yield pd.DataFrame({
                "doc_id": rows["_id"], "n_shingles": [len(s) for s in sets],
                "key_a": [mixed(s + o * ODD).sum().astype(np.int64) for s, o in zip(sets, order)],
                "key_b": [mixed(s * ODD ^ o).sum().astype(np.int64) for s, o in zip(sets, order)],
                "sketch": [s[:SKETCH].view(np.int64) for s in sets],
            })

    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    return rows.mapInPandas(of, "doc_id long, n_shingles long, key_a long, key_b long, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``node`` and ``value``: each class under the rarer half of its sketch, if enough of that is shared at all."""
    values = classes.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    held = values.join(shared, "value").groupBy("node", "size").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("held"))
    least = F.ceil(F.col("size") * OVERLAP).cast("int")
    held = held.where(F.size("held") >= least)
    return held.select("node", F.explode(F.slice("held", F.lit(1), F.size("held") - least + 1)).alias("x")).select("node", "x.value")


def blocks_of(lists: DataFrame) -> DataFrame:
    """``block`` and ``node``: documents to compare with each other. Any two of one list share a block, and a document can be in several.

    The list's document of least rank is its head. Lists that documents connect are one block if that has up to ``TILE_DOCS``
    documents; otherwise, the lists of each head are one.
    """
    heads = lists.groupBy("value").agg(F.min_by("node", rank("node")).alias("block"))
    headed = lists.join(heads, "value").select("block", "node").distinct().checkpoint()
    connected = connected_components(headed.select(F.col("block").alias("a"), F.col("node").alias("b")))
    large = connected.groupBy("component").count().where(F.col("count") > TILE_DOCS).select("component")
    small = connected.join(large, "component", "left_anti").select(F.col("component").alias("block"), "node")
    return small.unionByName(headed.join(connected.join(large, "component", "left_semi"), "node", "left_semi"))


def likely(x: int, sketch: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Which documents' sketches are like that of ``x``, judged on the part of the union that both sketches cover."""
    none = np.uint64(2**64 - 1)
    reach = np.minimum(np.where(full, sketch[:, -1], none), sketch[x, -1] if full[x] else none)[:, None]
    covered = (sketch <= reach) & (sketch < none)
    own = sketch[x][sketch[x] < none]
    at = np.minimum(np.searchsorted(own, sketch), len(own) - 1)
    both = ((own[at] == sketch) & covered).sum(axis=1)
    union = covered.sum(axis=1) + np.searchsorted(own, reach[:, 0], side="right") - both
    return both >= OVERLAP * union


def groups_in_tile(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per document, the place of the one that stands for all that pairs of ``percent`` similarity or more connect it with."""
    n = len(sets)
    sketch = np.full((n, SKETCH), 2**64 - 1, np.uint64)
    for i, s in enumerate(sets):
        sketch[i, : len(s)] = s[:SKETCH]
    sizes = np.array([len(s) for s in sets])
    starts, values = np.cumsum(sizes) - sizes, np.concatenate(sets)
    group, open_ = np.arange(n), np.ones(n, bool)
    while True:
        largest = np.bincount(group).argmax()
        waiting = np.flatnonzero(open_ & (group != largest))
        if not len(waiting):
            return group
        x = waiting[0]
        open_[x] = False
        near = np.flatnonzero(likely(x, sketch, sizes >= SKETCH) & (group != group[x]))
        if not len(near):
            continue
        rows = np.concatenate([values[starts[i] : starts[i] + sizes[i]] for i in near])
        at = np.minimum(np.searchsorted(sets[x], rows), sizes[x] - 1)
        both = np.add.reduceat((sets[x][at] == rows).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        for y in near[100 * both >= percent * (sizes[x] + sizes[near] - both)]:
            group[group == group[y]] = group[x]


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the least id that links lead to, and ``kept`` marks the documents with that id. Documents without words
    are linked with nothing. Rows of equal id are taken as documents of their own and share an outcome if their texts are alike;
    rows without an id never stand for others, and stay unless they copy a document that has one.
    """
    rows = sketches(docs, doc_id, text, words).checkpoint()
    keys = ["n_shingles", "key_a", "key_b"]
    classes = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*keys).agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")).checkpoint()
    lists = inverted_lists(classes).checkpoint()
    blocks = blocks_of(lists).checkpoint()

    # Each document of a large block goes to the tiles of its part with every other part.
    parts = blocks.groupBy("block").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("parts"))
    placed = blocks.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != F.col("part")) | (F.col("parts") == 1))
    tiles = placed.select("node", "block", "part", F.explode(others).alias("other")).select("node", "block", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "hashes": [shingle_hashes(t, words).tobytes() for t in batch["_text"]]})

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        group = groups_in_tile([np.frombuffer(h, np.uint64) for h in tile["hashes"]], percent)
        nodes, joined = tile["node"].to_numpy(), group != np.arange(len(group))
        return pd.DataFrame({"a": nodes[group[joined]], "b": nodes[joined]})

    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("_text")).where("_text IS NOT NULL")
    sets = texts.join(blocks.select("node"), "node", "left_semi").mapInPandas(full_sets, "node long, hashes binary")
    linked = connected_components(tiles.join(sets, "node").groupBy("block", "p", "q").applyInPandas(links, "a long, b long"))

    named = classes.select(*keys, "node").join(linked, "node", "left").select(*keys, F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, keys, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")
    )
