"""BPE encoding and decoding of whole texts, with long texts encoded as a tree of halves.

A text longer than a part is cut into parts that are encoded in parallel. Neighbours are then joined
pairwise up the tree: the tokens around the cut are encoded again in a window that doubles until its outer
tokens are those that both sides had. From there on, the sides hold as they are.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.token_counts import Remembered, merges
from starmart.llm.vocabulary import CHUNK, WORD, Vocabulary, load_vocabulary

# Tokens at either edge of a window that must be those of the side before its halves count as joined.
EDGE = 2


def encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """A function giving a text's token ids as packed 32-bit integers."""

    def word_ids(word: str) -> bytes:
        return array("i", [s for s in merges(word.encode(), vocabulary)[1] if s >= 0]).tobytes()

    words = Remembered(word_ids)
    chunks = Remembered(lambda chunk: b"".join(map(words.__getitem__, WORD.findall(chunk))))

    def encode(text: str) -> bytes:
        return b"".join(
            array("i", [vocabulary.special[s]]).tobytes() if s in vocabulary.special else b"".join(map(chunks.__getitem__, CHUNK.findall(s)))
            for s in vocabulary.sections(text)
        )

    return encode


def in_parts(rows: pa.Array, sizes: pa.Array, at_once: int = 1_000_000) -> Iterator[pa.Array]:
    """A batch in runs of rows of bounded size, so that little is unpacked at a time; an empty one as it is."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False)) // at_once
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
    return (rows[a:b] for a, b in zip(bounds, bounds[1:]))


def join_halves(left: np.ndarray, right: np.ndarray, encode: Callable[[str], bytes], tokens: list[bytes], window: int = 16) -> np.ndarray:
    """The ids of two neighbouring stretches of one text, from the ids that each has alone."""
    inside = lambda i: tokens[i][:1] and 0x80 <= tokens[i][0] < 0xC0  # the token starts within a character
    while True:
        a, b = max(0, len(left) - window), min(len(right), window)
        while a > 0 and inside(left[a]):
            a -= 1
        while b < len(right) and inside(right[b]):
            b += 1
        again = np.frombuffer(encode(b"".join(tokens[i] for i in (*left[a:], *right[:b])).decode()), np.int32)
        if (a == 0 or np.array_equal(again[:EDGE], left[a : a + EDGE])) and (b == len(right) or np.array_equal(again[-EDGE:], right[b - EDGE : b])):
            return np.concatenate([left[:a], again, right[b:]])
        window *= 2


def join_parts(parts: list[np.ndarray], encode: Callable[[str], bytes], tokens: list[bytes]) -> np.ndarray:
    """Join neighbours pairwise until one stretch is left."""
    while len(parts) > 1:
        parts = [join_halves(*parts[i : i + 2], encode, tokens) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def encode(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", into: str = "token_ids", part_chars: int = 1 << 16) -> DataFrame:
    """Add the token ids of each text as an array column ``into`` (replacing a column of that name).

    Ids equal the tokenizer's own without begin or end tokens; special strings inside a text become their
    token. NULL and empty texts give an empty array. Texts over ``part_chars`` code points are encoded in parts
    by many tasks, equal texts once. Every row is kept, repeated ones too, in no particular order.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_text = encoder(vocabulary)
        for texts in batches:
            parts = []
            for some in in_parts(texts, pc.utf8_length(texts)):
                ids = [encode_text(t) if t else b"" for t in some.to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
            yield pa.concat_arrays(parts)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.asarray(x, np.int32) for x in rows.sort_values("_part")["_ids"]]
        return pd.DataFrame({"_text_key": rows["_text_key"][:1], "_ids": [join_parts(parts, encoder(vocabulary), vocabulary.tokens)]})

    is_long = F.coalesce(F.char_length(text) > part_chars, F.lit(False))
    kept = [c for c in docs.columns if c != into or c == text]
    whole = docs.where(~is_long).withColumn("_ids", ids_of(F.col(text)))
    long = docs.where(is_long).withColumn("_text_key", F.sha2(text, 256))
    parts = (
        long.select("_text_key", F.col(text).alias("_text")).dropDuplicates(["_text_key"])
        .select("_text_key", F.posexplode(F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{part_chars}}}"), F.lit(0))).alias("_part", "_text"))
        .repartition("_text_key", "_part")
        .select("_text_key", "_part", ids_of("_text").alias("_ids"))
    )
    encoded = parts.groupBy("_text_key").applyInPandas(joined, "_text_key string, _ids array<int>")
    together = whole.unionByName(long.join(encoded, "_text_key").drop("_text_key"))
    return together.select(*[c for c in kept if c != into], F.col("_ids").alias(into))


def decode(docs: DataFrame, tokenizer_file: str | None = None, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for as a string column ``into``.

    Special tokens are written out. Bytes that form no character become U+FFFD. A NULL array gives an empty text;
    an id outside the vocabulary or a NULL id stands for nothing.
    """
    tokens = load_vocabulary(tokenizer_file).tokens

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array([*tokens, b""], dtype=object)
        for batch in batches:
            parts = []
            for rows in in_parts(batch, batch.value_lengths()):
                values = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                pieces = table[np.where((values < 0) | (values >= len(tokens)), len(tokens), values)]
                ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
                parts.append(pa.array([b"".join(pieces[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string()))
            yield pa.concat_arrays(parts)

    return docs.withColumn(into, text_of(F.col(ids)))
