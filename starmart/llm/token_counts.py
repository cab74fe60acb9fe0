"""Token counts of whole texts by byte-pair merging, without producing the tokens.

The symbols of a word form a linked list and its adjacent pairs a heap. The pair of lowest rank is
popped and merged again and again; the count is the number of initial symbols less the merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vocabulary import CHUNK, PAIR, WORD, Vocabulary, load_vocabulary


def merges(word: bytes, vocabulary: Vocabulary) -> tuple[int, list[int]]:
    """The number of merges in a word, and its symbols afterwards with -1 for those merged away."""
    rank_of, merged, end = vocabulary.ranks.get, vocabulary.merged, len(word)
    symbols = [vocabulary.byte_ids[b] for b in word]
    pairs = [a * PAIR + b for a, b in zip(symbols, symbols[1:])]
    heap = [(rank, i, pairs[i]) for i, rank in enumerate(map(rank_of, pairs)) if rank is not None]
    heapify(heap)
    before, after = list(range(-1, end)), list(range(1, end + 1))
    symbols.append(-1)  # stands behind the last
    done = 0
    while heap:
        rank, i, pair = heappop(heap)
        j = after[i]
        left = symbols[i]
        if left < 0 or left * PAIR + symbols[j] != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = new, _ = merged[rank], -1
        k = after[i] = after[j]
        before[k] = i
        done += 1
        if k < end and (rank := rank_of(pair := new * PAIR + symbols[k])) is not None:
            heappush(heap, (rank, i, pair))
        if i and (rank := rank_of(pair := symbols[h := before[i]] * PAIR + new)) is not None:
            heappush(heap, (rank, h, pair))
    return done, symbols


class Remembered(dict):
    """Results by chunk of text, computed when first asked for; emptied when ``limit`` are held."""

    def __init__(self, compute: Callable, limit: int = 250_000, longest: int = 64):
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = value
        return value


def token_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """A function giving the number of tokens of a text."""

    def in_word(word: str) -> int:
        data = word.encode()
        return len(data) - merges(data, vocabulary)[0]

    words = Remembered(in_word)
    chunks = Remembered(lambda chunk: sum(map(words.__getitem__, WORD.findall(chunk))))

    def count(text: str) -> int:
        return sum(1 if s in vocabulary.special else sum(map(chunks.__getitem__, CHUNK.findall(s))) for s in vocabulary.sections(text))

    return count


def with_token_counts(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the token count of each text as a long column ``into`` (replacing a column of that name).

    Counts equal the tokenizer's own without begin or end tokens; special strings inside a text count as
    one token. NULL and empty texts have 0 tokens. Texts are never cut; every row is kept, repeated ones too.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text)))
