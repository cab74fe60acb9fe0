"""A document quality score from a conditional random field over its lines.

Every line is labelled good or bad from its own measures and those of the lines beside it. A document's score is
the mean probability of a good line, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chain_model import ChainModel, train

# The bytes whose share of a line is measured.
KINDS = [b"#*$%&|<>", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b" \t\v\f\r"]
GOOD = 1
PIECE = 1000


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, the lines' lengths in bytes, and the number of lines of each text."""
    data = np.frombuffer("".join(t + "\n" for t in texts).encode(), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = np.maximum(ends - starts, 1)
    columns = []
    for kind in KINDS:
        table = np.zeros(256, np.int32)
        table[list(kind)] = 1
        columns.append(np.add.reduceat(table[data], starts) / size)
    words = columns[-1] * size + 1
    n_lines = np.array([t.count("\n") + 1 for t in texts])
    seen: list[float] = []
    for t in texts:
        known: set[str] = set()
        for line in t.split("\n"):
            seen.append(float(line in known))
            known.add(line)
    split = [line.split(" ") for t in texts for line in t.split("\n")]
    repeated = [1 - len(set(x)) / len(x) for x in split]
    in_a_row = [2 * sum(map(eq, x, x[1:])) / len(x) for x in split]
    own = np.column_stack([*(10 * c for c in columns[:-1]), size / words / 5 - 1, np.log(words) / 4, seen, repeated, in_a_row])
    own = np.clip(own, -4, 4)
    first, last = np.cumsum(n_lines) - n_lines, np.cumsum(n_lines) - 1
    above, below = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    above[first], below[last] = own[first], own[last]
    return np.column_stack([own, above, below, np.ones(len(own))]), size, n_lines


def fit(docs: DataFrame, labels: DataFrame, most_docs: int = 2000, rounds: int = 150) -> tuple[ChainModel, float]:
    """Train on at most ``most_docs`` labelled documents, picked by a hash of their id; also the share of good ones.

    ``labels`` has doc_id and quality (1 good, 0 bad); the lines of a document take its label. Rows without an
    id, label or text are left out. Without any usable row, the model finds every line as likely good as bad.
    """
    picked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("_quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(most_docs)
    named = docs.where("text IS NOT NULL AND text != ''").select("doc_id", "text").join(picked, "doc_id")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            features, _, n_lines = line_features(rows["text"].tolist())
            parts = np.split(features.astype(np.float32), np.cumsum(n_lines)[:-1]) if len(rows) else []
            yield pd.DataFrame({"doc_id": rows["doc_id"], "quality": rows["_quality"], "features": [p.tobytes() for p in parts], "lines": n_lines})

    rows = named.mapInPandas(measured, "doc_id long, quality int, features binary, lines long").toPandas().sort_values("doc_id", kind="stable")
    width = 3 * (len(KINDS) + 4) + 1
    if rows.empty:
        return ChainModel(np.zeros((width, 2)), np.zeros((2, 2))), 0.5
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, width).astype(float)
    lengths = rows["lines"].to_numpy()
    return train(features, np.repeat(rows["quality"].to_numpy(), lengths), lengths, 2, rounds), float(rows["quality"].mean())


def score(docs: DataFrame, model: ChainModel, usual: float, text: str = "text", into: str = "score") -> DataFrame:
    """Add each text's quality between 0 and 1 as ``into``; NULL and empty texts get ``usual``. Every row is kept."""

    def scores_of(texts: list[str]) -> np.ndarray:
        features, size, n_lines = line_features(texts)
        chance = model.marginals(features @ model.weights, n_lines)[0][:, GOOD]
        first = np.cumsum(n_lines) - n_lines
        return np.add.reduceat(chance * size, first) / np.add.reduceat(size, first)

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.reset_index(drop=True)
            found, full = np.full(len(texts), usual), np.flatnonzero([bool(t) for t in texts])
            for i in range(0, len(full), PIECE):
                at = full[i : i + PIECE]
                found[at] = scores_of(texts[at].tolist())
            yield pd.Series(found)

    return docs.withColumn(into, quality(F.col(text)))
