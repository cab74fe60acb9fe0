"""Groups of documents joined by the Jaccard similarity of their word shingles, found by prefix filtering.

Each document's shingles are put in one order for all, rare ones first. Similar documents must then share a shingle among the
first few, so only those are joined. Of the pairs that meet there, most are ruled out by their lengths, by how much is left
behind the shared shingle, and by how the remaining shingles are spread; only what passes is compared in full.

All documents that meet at a shingle are first compared with one of them, the hub, which has the fewest shingles of its own. In
a large group of near copies this joins most of them. Only documents that it leaves outside are then compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, rank
from starmart.llm.near_duplicates import ODD, mixed, shingle_hashes
from starmart.llm.source_mixing import stored

# Frequencies are counted in so many slots, which shingles share by their hash. They only decide the order.
SLOTS = 1 << 20
SLOT_PARTS = 256
# First shingles that are searched for equal ones together, on average.
RANGE_TOKENS = 250_000
# What one task compares at a time, at most on average.
TILE_DOCS, TILE_SHINGLES = 4000, 2_000_000


def least_overlap(both_sizes: np.ndarray, percent: int) -> np.ndarray:
    """The shingles that two sets must share, from the sum of their sizes."""
    return -(-percent * both_sizes // (100 + percent))


def set_key(hashes: np.ndarray) -> np.int64:
    """A number that only equal sets share."""
    return mixed(hashes ^ ODD).sum(dtype=np.uint64).astype(np.int64)


def slot_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many documents hold a shingle of each slot: one array of fixed size."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int64)
        for rows in batches:
            for start in range(0, len(rows), 500):
                hashes = [shingle_hashes(t or "", words) for t in rows["_text"][start : start + 500]]
                counts += np.bincount((np.concatenate(hashes) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield pd.DataFrame({"part": range(SLOT_PARTS), "counts": [c.tobytes() for c in np.split(counts.astype(np.int32), SLOT_PARTS)]})

    def summed(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for rows in batches for c in rows["counts"])
        yield pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})

    parts = texts.select("_text").mapInPandas(counted, "part int, counts binary").groupBy("part").applyInPandas(summed, "part int, counts binary")
    found = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in parts.collect()}
    return np.concatenate([found[i] for i in range(SLOT_PARTS)]) if found else np.zeros(SLOTS, np.int64)


def shared_prefixes(texts: DataFrame, words: int, percent: int, shingles: int) -> DataFrame:
    """The first shingles of each set, in the order that puts rare ones first, as far as sets of like size have them among their first.

    ``node`` is the set and ``n`` its size, ``token`` the shingle, ``place`` where it stands, and ``seen`` how many of these stand
    before it. ``shingles`` is about how many all sets have. The first shingles travel packed, by ranges of their hashes.
    """
    counts = texts.sparkSession.sparkContext.broadcast(slot_counts(texts, words))
    ranges = max(1, shingles * (100 - percent) // 100 // RANGE_TOKENS)
    columns = {"node": np.int64, "n": np.int32, "place": np.int32, "token": np.int64}

    def packed(held: list[tuple]) -> pd.DataFrame:
        node, n, place, token = (np.concatenate(x) for x in zip(*held))
        part = (token.view(np.uint64) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        each, begins = np.unique(part[order], return_index=True)
        return pd.DataFrame({"part": each.astype(np.int64)} | {
            name: [x.astype(columns[name]).tobytes() for x in np.split(values[order], begins[1:])] for name, values in zip(columns, (node, n, place, token))
        })

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held, size = set(), [], 0
        for rows in batches:
            for text in rows["_text"]:
                hashes = shingle_hashes(text or "", words)
                node, n = set_key(hashes), len(hashes)
                if not n or node in known:
                    continue
                known.add(node)
                end = n + percent * -n // 100 + 1
                count = counts.value[(hashes % np.uint64(SLOTS)).astype(np.int64)]
                few = np.flatnonzero(count <= np.partition(count, end - 1)[end - 1])
                token = hashes[few[np.argsort(count[few], kind="stable")[:end]]].view(np.int64)
                held.append((np.full(end, node), np.full(end, n), np.arange(end), token))
                size += end
                if size > 2_000_000:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({c: np.frombuffer(b"".join(rows[c]), t) for c, t in columns.items()}).drop_duplicates(["token", "node"])
        found = found.sort_values(["token", "n"])
        token, n = found["token"].to_numpy(), found["n"].to_numpy().astype(np.int64)
        like = (token[1:] == token[:-1]) & (100 * n[:-1] >= percent * n[1:])  # the next larger set could be similar
        return found[np.append(like, False) | np.append(False, like)]

    packs = texts.select("_text").mapInPandas(first, "part long, node binary, n binary, place binary, token binary")
    met = packs.groupBy("part").applyInPandas(shared, "node long, n int, place int, token long")
    return met.withColumn("seen", F.row_number().over(Window.partitionBy("node").orderBy("place")) - 1)


def links_in_tile(tile: pd.DataFrame, hub: int, words: int, percent: int) -> pd.DataFrame:
    """Links between documents of different ``label``, at least one of each pair marked ``outside``; enough of them to connect all
    that similar pairs connect. Each pair is compared in one place: with a hub where it is the hub, otherwise at the least hub of the
    shingles that both have."""
    tile = tile.sort_values("outside", ascending=False, kind="stable").drop_duplicates("node")
    sets = [shingle_hashes(t, words) for t in tile["_text"]]
    own_text = [set_key(s) == node for s, node in zip(sets, tile["node"])]  # ids can repeat, with other texts
    tile, sets = tile[own_text].reset_index(drop=True), [s for s, own in zip(sets, own_text) if own]
    if len(tile) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    node, outside, n = tile["node"].to_numpy(), tile["outside"].to_numpy(), tile["n"].to_numpy().astype(np.int64)
    label = pd.factorize(tile["label"])[0]
    values = np.concatenate(sets)
    starts = np.cumsum(n) - n
    spread = np.bincount(np.repeat(np.arange(len(n)), n) * 16 + (mixed(values) >> np.uint64(60)).astype(np.int64), minlength=16 * len(n)).reshape(-1, 16)
    entries = np.concatenate([np.asarray([(e["token"], e["place"], e["seen"], e["hub"]) for e in es], np.int64) for es in tile["entries"]])
    owner = np.repeat(np.arange(len(n)), [len(es) for es in tile["entries"]])
    first, last = np.searchsorted(owner, np.arange(len(n))), np.searchsorted(owner, np.arange(len(n)), side="right")
    here = np.flatnonzero(entries[:, 3] == hub)
    here = here[np.argsort(entries[here, 0], kind="stable")]
    tokens, found = entries[here, 0], []
    for x in np.flatnonzero(outside):
        own = entries[first[x] : last[x]]
        own = own[own[:, 3] == hub]
        low, high = np.searchsorted(tokens, own[:, 0]), np.searchsorted(tokens, own[:, 0], side="right")
        at = here[np.concatenate([np.arange(a, b) for a, b in zip(low, high)])] if len(own) else here[:0]
        mine, y = np.repeat(own, high - low, axis=0), owner[at]
        least = least_overlap(n[x] + n[y], percent)
        # Shared before this shingle are at most those that anyone shares, and behind it at most what the smaller rest holds.
        reach = np.minimum(mine[:, 2], entries[at, 2]) + np.minimum(n[x] - mine[:, 1], n[y] - entries[at, 1])
        y = np.unique(y[(reach >= least) & (np.minimum(n[x], n[y]) * 100 >= percent * np.maximum(n[x], n[y]))])
        y = y[(label[y] != label[x]) & (~outside[y] | (node[y] > node[x]))]
        y = y[np.minimum(spread[x], spread[y]).sum(axis=1) >= least_overlap(n[x] + n[y], percent)]
        if node[x] != hub:
            hub_of = dict(entries[first[x] : last[x], ::3].tolist())
            common = [{hub_of[t] for t in entries[first[j] : last[j], 0].tolist() if t in hub_of} for j in y]
            y = np.array([j for j, hubs in zip(y, common) if min(hubs) == hub and not hubs & {node[x], node[j]}], np.int64)
        if not len(y):
            continue
        own_values = values[starts[x] : starts[x] + n[x]]
        rows = np.concatenate([values[starts[j] : starts[j] + n[j]] for j in y])
        same = own_values[np.minimum(np.searchsorted(own_values, rows), n[x] - 1)] == rows
        both = np.add.reduceat(same.astype(np.int64), np.cumsum(n[y]) - n[y])
        for j in y[100 * both >= percent * (n[x] + n[y] - both)]:
            if label[j] != label[x]:
                found.append((node[x], node[j]))
                label[label == label[j]] = label[x]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def compared(members: DataFrame, held: DataFrame, words: int, percent: int) -> DataFrame:
    """The links that :func:`links_in_tile` finds among the ``members`` of each ``hub``, in tiles that any task can hold."""
    parts = lambda of: F.ceil(F.greatest(F.count_if(of) / TILE_DOCS, F.sum(F.when(of, F.col("n"))) / TILE_SHINGLES, F.lit(1))).cast("int")
    sizes = members.groupBy("hub").agg(parts(F.lit(True)).alias("all_parts"), parts(F.col("outside")).alias("out_parts"))
    placed = members.join(sizes, "hub")
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    inside = placed.where("NOT outside OR all_parts > 1 OR out_parts > 1")
    inside = inside.select("hub", "node", "label", "n", F.lit(False).alias("outside"), part("all_parts").alias("q"), each("out_parts").alias("p"))
    outside = placed.where("outside").select("hub", "node", "label", "n", "outside", part("out_parts").alias("p"), each("all_parts").alias("q"))

    def links(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return links_in_tile(tile, key[0], words, percent)

    return inside.unionByName(outside).join(held, "node").groupBy("hub", "p", "q").applyInPandas(links, "a long, b long")


def shingle_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that links lead to.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100. A
    text with fewer words is one shingle. Documents without words are linked with nothing. Rows of equal id share an outcome if
    their texts are alike; rows without an id get no ``component_id`` unless their texts are like one that has. Other columns of
    ``docs`` are not read.
    """

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_hashes(t or "", words) for t in rows["_text"]]
            yield pd.DataFrame({"doc_id": rows["_id"], "n_shingles": [len(s) for s in sets], "node": [set_key(s) for s in sets]})

    texts = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    rows = texts.mapInPandas(keyed, "doc_id long, n_shingles long, node long").checkpoint()
    # Equal sets are one node from here on, read from the document of least id.
    classes = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("_id"))
    shingles = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    met = shared_prefixes(texts, words, percent, shingles).checkpoint()
    fewest_own = F.struct((F.col("place") - F.col("seen")) / F.col("n"), rank("node"))
    hubs = met.groupBy("token").agg(F.min_by(F.struct("node", "n", "place", "seen"), fewest_own).alias("h"))
    met = met.join(hubs, "token").withColumn("hub", F.col("h.node")).checkpoint()

    entries = met.groupBy("node").agg(F.collect_list(F.struct("token", "place", "seen", "hub")).alias("entries"))
    held = stored(texts.where("_text IS NOT NULL").join(classes, "_id").join(entries, "node").select("node", "_text", "entries"), "similar-texts")

    # What sizes and places rule out is not sent to the hub.
    reach = F.least(F.col("seen"), F.col("h.seen")) + F.least(F.col("n") - F.col("place"), F.col("h.n") - F.col("h.place"))
    possible = reach * (100 + percent) >= percent * (F.col("n") + F.col("h.n"))
    near = met.where(possible & (F.col("node") != F.col("hub"))).select("hub", "node", "n", F.col("h.n").alias("hub_n")).distinct()
    pair = F.array(F.struct("node", "n", F.lit(False).alias("outside")), F.struct(F.col("hub").alias("node"), F.col("hub_n").alias("n"), F.lit(True).alias("outside")))
    stars = near.select("hub", F.explode(pair).alias("x")).select("hub", "x.*").distinct().withColumn("label", F.col("node"))
    stars = compared(stars, held, words, percent).checkpoint()

    # Hubs are compared with all that meet them by now, so only pairs of others are left.
    members = met.where("node != hub").select("hub", "node", "n").distinct()
    labelled = members.join(connected_components(stars), "node", "left").select("hub", "node", "n", F.coalesce("component", "node").alias("label")).checkpoint()
    sizes = labelled.groupBy("hub", "label").count().groupBy("hub").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels"))
    still_open = labelled.join(sizes.where("labels > 1"), "hub").select("hub", "node", "n", "label", (F.col("label") != F.col("main")).alias("outside"))
    linked = connected_components(stars.unionByName(compared(still_open, held, words, percent)))

    joined = classes.join(linked, "node", "left").select("node", "_id", F.coalesce("component", "node").alias("component"))
    named = joined.join(joined.groupBy("component").agg(F.min("_id").alias("component_id")), "component").select("node", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce(alone, "doc_id").alias("component_id"))
