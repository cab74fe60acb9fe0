"""Ranked search of short items in all documents, by sums of integer term weights.

The terms of the items are divided among owners, rarest first. Bundles of items travel from one owner to the next, one bundle
for each block of documents, and carry the scores that documents have so far. At each owner a bundle meets the block's postings of
that owner's terms and adds what these contribute. After each owner, documents drop out that cannot come
among the best of their block any more, whatever the terms still to come add.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import run_dir

# Every other byte belongs to a term: letters and digits of ASCII, and all bytes of other characters.
LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in LETTERS else 0x20 for b in range(256))
OWNERS = 3
BLOCK_DOCS = 4096
# Items are searched in bundles of up to so many characters of text (or one item), so what the tasks know of them is bounded.
BUNDLE_CHARS = 1 << 20


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z as a-z."""
    return text.encode().translate(FOLDED).split() if text else []


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: id, number of terms, and the number and frequency of each term of the vocabulary in it."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = known.value.get
        for rows in batches:
            sizes, held = [], []
            for text in rows["_text"]:
                words = terms(text)
                sizes.append(len(words))
                held.append(np.unique(np.array([i for i in map(get, words) if i is not None], np.int32), return_counts=True))
            yield pd.DataFrame({"doc_id": rows["_id"], "n": sizes, "terms": [t for t, _ in held], "counts": [c for _, c in held]})

    return docs.mapInPandas(found, "doc_id long, n long, terms array<int>, counts array<int>")


def add_scores(bundle: pd.DataFrame, rows: pd.DataFrame, items: list[dict[int, int]], weights: np.ndarray, scale: tuple[int, int], to_come: np.ndarray, top: int) -> pd.DataFrame:
    """One block's bundle after one owner's terms. ``items`` has the terms of each item with their repeats, ``scale`` the numbers of
    documents and of all their terms, and ``to_come`` what each item can still gain at later owners."""
    carried = {i: (np.asarray(d, np.int64), np.asarray(s, np.int64)) for i, d, s in zip(bundle["item"], bundle["docs"], bundle["scores"])}
    ids = np.unique(np.concatenate([rows["doc_id"].to_numpy(np.int64), *(d for d, _ in carried.values())]))
    found = {}
    if len(rows):
        lengths = [len(t) for t in rows["terms"]]
        term, tf = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["counts"].to_list()).astype(np.int64)
        doc = np.repeat(np.searchsorted(ids, rows["doc_id"].to_numpy(np.int64)), lengths)
        m = np.repeat(25 + 75 * rows["n"].to_numpy(np.int64) * scale[0] // scale[1], lengths)
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        order = np.argsort(term, kind="stable")
        each, begins = np.unique(term[order], return_index=True)
        found = {t: (doc[at], gain[at]) for t, at in zip(each.tolist(), np.split(order, begins[1:]))}
    out = []
    for item, repeats in enumerate(items):
        total = np.zeros(len(ids), np.int64)
        if item in carried:
            total[np.searchsorted(ids, carried[item][0])] = carried[item][1]
        for t in repeats.keys() & found.keys():
            np.add.at(total, found[t][0], repeats[t] * found[t][1])
        at = np.flatnonzero(total)
        if len(at) > top:
            at = at[total[at] + to_come[item] >= np.partition(total, -top)[-top]]
        if len(at):
            out.append((item, ids[at], total[at]))
    return pd.DataFrame(out, columns=["item", "docs", "scores"])


def search_bundle(docs: DataFrame, items: list[list[bytes]], top: int) -> DataFrame:
    """``item`` (its place), ``doc_id`` and ``score`` of the documents that are among the best of their block."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for words in items for t in words}))}
    folder = run_dir(spark, "search-postings")
    postings(docs, vocabulary).write.parquet(folder)
    rows = spark.read.parquet(folder)
    n_docs, n_terms, n_rows = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term of the bundle
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    counted = [{vocabulary[w]: k for w, k in Counter(words).items()} for words in items]

    # Terms by falling weight, cut where the owners have about as many uses in items each.
    uses = np.bincount([t for item in counted for t in item], minlength=len(vocabulary))
    order = np.argsort(-weights, kind="stable")
    owner = np.empty(len(order), np.int64)
    owner[order] = (np.cumsum(uses[order]) - 1) * OWNERS // max(1, uses.sum())
    # No document gains more from a term than a million times its weight.
    most = lambda item, stage: sum(k * int(weights[t]) * 1_000_000 for t, k in item.items() if owner[t] > stage)
    blocks = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-n_rows // BLOCK_DOCS))))
    state = "block long, item long, docs array<long>, scores array<long>"
    bundles = spark.createDataFrame([], state)
    for stage in range(OWNERS):
        to_come = np.array([most(item, stage) for item in counted], np.int64)

        def owned(batches: Iterator[pd.DataFrame], stage: int = stage) -> Iterator[pd.DataFrame]:
            for part in batches:
                own = [owner[t] == stage for t in part["terms"]]
                part = part.assign(terms=[t[o] for t, o in zip(part["terms"], own)], counts=[c[o] for c, o in zip(part["counts"], own)])
                yield part[[o.any() for o in own]]

        def step(key: tuple, bundle: pd.DataFrame, found: pd.DataFrame, *, to_come: np.ndarray = to_come) -> pd.DataFrame:
            return add_scores(bundle, found, counted, weights, (n_docs, n_terms), to_come, top).assign(block=key[0])

        found = rows.mapInPandas(owned, rows.schema).withColumn("block", blocks)
        bundles = bundles.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(step, state)
    return bundles.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("x")).select("item", F.col("x.docs").alias("doc_id"), F.col("x.scores").alias("score"))


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", top: int = 10) -> DataFrame:
    """For each item the ``top`` documents of highest score: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII. A rarer term weighs more, and a term counts less in longer
    documents. Documents that share no weighing term with an item are not ranked for it; equal scores rank by ascending id. Each row
    of ``items`` is ranked on its own; one without text finds nothing. Documents without an id take no part, and the scores of
    documents with equal ids add up. Items are read one after another and searched in bundles of bounded size, each
    bundle in one pass over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text")).where("_id IS NOT NULL")
    id_type = items.select(item_id).schema[0].dataType.simpleString()

    def ranked(bundle: list[tuple]) -> DataFrame:
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(bundle)], f"item long, item_id {id_type}")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = search_bundle(rows, [words for _, words in bundle], top).withColumn("rank", place).where(F.col("rank") <= top)
        return best.join(names, "item").select("item_id", "rank", "doc_id", "score")

    results, bundle, held = [], [], 0
    for item in items.select(item_id, item_text).toLocalIterator():
        if held and held + len(item[1] or "") > BUNDLE_CHARS:
            results.append(ranked(bundle))
            bundle, held = [], 0
        bundle.append((item[0], terms(item[1])))
        held += len(item[1] or "")
    return reduce(DataFrame.unionByName, results + [ranked(bundle)])
