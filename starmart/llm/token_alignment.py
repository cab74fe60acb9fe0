"""Alignment of the tokens that two tokenizers cut from the same text: one byte-level BPE, one of sentence pieces.

Both libraries say where a token's characters lie, which gives a coarse cut. Tokens that share a character, or stand for single
bytes of one, are told apart by the bytes that they decode to. In ASCII text every token is as long as its bytes, so the
libraries are not asked for positions there.

No token of either vocabulary reaches beyond the end of a word, so texts are encoded word by word and common words are
remembered. How often two tokens are linked is counted over all documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.source_mixing import stored
from starmart.llm.vocabulary import WHITE, printable_bytes

# A link of two tokens as one integer: id of the first * PAIR + id of the second. Fits 32 bits for vocabularies like these.
PAIR = 1 << 15
# Words remembered by a process at most, and how many characters of text are worked through at a time.
WORDS, AT_ONCE = 400_000, 2_000_000
# Pairs of tokens whose counts a task holds at a time.
COUNTS = 4_000_000


def token_sizes(begins: np.ndarray, ends: np.ndarray, decoded: np.ndarray) -> np.ndarray:
    """The bytes of each token. A token is as long as its characters, unless it shares one with a neighbour or has none of its
    own; then it is as long as what it decodes to."""
    before = (np.append(-1, begins[:-1]) < begins) & (np.append(0, ends[:-1]) <= begins)
    alone = before & (begins < ends) & (ends <= np.append(begins[1:], ends[-1:]))
    return np.where(alone, ends - begins, decoded)


class Tokens:
    """The tokens of words in one array, with the place of each word's first."""

    def __init__(self):
        self.ids, self.sizes, self.starts = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
        self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and bytes of the words' tokens one after another, and the number of tokens of each word."""
        counts = self.starts[words + 1] - self.starts[words]
        at = np.arange(counts.sum()) + np.repeat(self.starts[words] - np.cumsum(counts) + counts, counts)
        return self.ids[at], self.sizes[at], counts


class Aligner:
    """Aligns texts; made in each process from the contents of the two tokenizer files."""

    def __init__(self, bpe: str, pieces: bytes):
        self.bpe, self.pieces = Tokenizer.from_str(bpe), SentencePieceProcessor(model_proto=pieces)
        self.bpe.encode_special_tokens = True
        as_byte = printable_bytes()
        vocabulary = {i: t for t, i in self.bpe.get_vocab().items()}
        self.a_bytes = [bytes(as_byte[c] for c in vocabulary.get(i, "") if c in as_byte) for i in range(max(vocabulary) + 1)]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = np.array(list(map(len, self.a_bytes))), np.array(list(map(len, self.b_bytes)))
        self.space = self.pieces.piece_to_id("▁")
        plain = [p for i, p in enumerate(names) if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))]
        # White space that some piece has behind other characters does not start a new word.
        inner = {c for p in plain for c in re.findall(f"(?<=[^{WHITE}▁])[{WHITE}▁]", p) + re.findall(f"(?<=▁)[{WHITE}]", p)}
        if "▁" in inner or len(names) > PAIR or any("\n" in p for p in plain) or any(regex.search(r"\p{L}[^\p{L}]", p) for p in plain if not inner & set(p)):
            raise ValueError("the sentence pieces cross the ends of words, or are too many")
        inside = f"[{''.join(sorted(inner))}]" if inner else "(?!)"
        start = f"(?:{inside}[{WHITE}]*)*"
        self.words = regex.compile(rf"[{WHITE}]*[^{WHITE}\p{{L}}]*\p{{L}}+|[{WHITE}]*(?:[^{WHITE}\p{{L}}]+{start})+\p{{L}}*|[{WHITE}]+")
        width = max(len(self.a_bytes), len(names))
        self.written = np.array([f"{mark}{i}" for mark in ",;|" for i in range(width)], object).reshape(3, width)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first, self.second, self.lossy = Tokens(), Tokens(), np.empty(0, bool)

    def learn(self, words: list[str]) -> None:
        """Encode new words with both libraries."""
        words.sort(key=lambda w: not w.isascii())
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        ascii_ = sum(map(str.isascii, words))
        firsts = self.bpe.encode_batch(words, add_special_tokens=False)
        # The library puts a blank before each text, so a word that begins with one goes without it. Others follow a line break,
        # which no piece joins to anything; it is taken off again with the blank.
        own = [w[0] == " " for w in words]
        bare = [w[1:] if o else "\n" + w for w, o in zip(words, own)]
        seconds = [(b or [self.space]) if o else b[2:] for b, o in zip(self.pieces.encode(bare, num_threads=1), own)]
        a_counts, b_counts = np.array([len(e.ids) for e in firsts]), np.array(list(map(len, seconds)))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in ((e.ids for e in firsts), seconds))
        data = [w.encode() for w in words]
        back = [b"".join(map(table.__getitem__, ids)) for table, lists in ((self.a_bytes, (e.ids for e in firsts)), (self.b_bytes, seconds)) for ids in lists]
        self.lossy = np.append(self.lossy, [not (d == x == y) for d, x, y in zip(data, back, back[len(words) :])])
        a_sizes, b_sizes = self.a_sizes[a], self.b_sizes[b]
        if ascii_ < len(words):
            other = "".join(words[ascii_:])
            code = np.frombuffer(other.encode("utf-32-le"), np.uint32)
            byte = np.append(0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))
            begin = np.append(0, np.cumsum([len(w) for w in words[ascii_:]]))[:-1]
            spans = np.array([x for e in firsts[ascii_:] for x in e.offsets]) + np.repeat(begin, a_counts[ascii_:])[:, None]
            a_from = a_counts[:ascii_].sum()
            a_sizes[a_from:] = token_sizes(byte[spans[:, 0]], byte[spans[:, 1]], a_sizes[a_from:])
            found = self.pieces.encode(bare[ascii_:], return_type="proto", num_threads=1)
            after_blank = lambda pieces: [(p.begin + (k > 0), p.end + 1) for k, p in enumerate(pieces)]
            spans = [after_blank(x.pieces) if o else [(p.begin - 1, p.end - 1) for p in x.pieces[2:]] for x, o in zip(found, own[ascii_:])]
            spans = np.array([x for s in spans for x in s]) + np.repeat(byte[begin], b_counts[ascii_:])[:, None]
            b_from = b_counts[:ascii_].sum()
            b_sizes[b_from:] = token_sizes(spans[:, 0], spans[:, 1], b_sizes[b_from:])
        self.first.add(a, a_sizes, a_counts)
        self.second.add(b, b_sizes, b_counts)

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: tokens of either tokenizer, groups, links, the groups as text, distinct links and how often each occurs."""
        if len(self.known) > WORDS:
            self.forget()
        split = [self.words.findall(" " + t) if t else [] for t in texts]
        if fresh := set(chain.from_iterable(split)) - self.known.keys():
            self.learn(list(fresh))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        text_of = np.repeat(np.arange(len(texts)), list(map(len, split)))
        whole = ~np.isin(text_of, text_of[self.lossy[words]])
        words, text_of = words[whole], text_of[whole]
        a, a_sizes, a_counts = self.first.of(words)
        b, b_sizes, b_counts = self.second.of(words)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)

        # Everything by byte of the texts behind each other: whether a token ends there, and how many have ended.
        size = int(a_sizes.sum()) + 1
        a_cut, b_cut = np.zeros(size, bool), np.zeros(size, bool)
        a_cut[a_ends] = b_cut[b_ends] = True
        a_done, b_done, both = np.cumsum(a_cut), np.cumsum(b_cut), a_cut & b_cut
        cuts = np.flatnonzero(a_cut | b_cut)
        links = (a[a_done[cuts - 1]] * PAIR + b[b_done[cuts - 1]]).astype(np.uint32).view(np.int32)

        # Tokens of a group in turn: first those of one tokenizer, then those of the other.
        edges, group = np.append(0, np.flatnonzero(both)), np.cumsum(both)
        a_group, b_group = group[a_ends - 1], group[b_ends - 1]
        leads = lambda groups: np.append(True, groups[1:] != groups[:-1])[: len(groups)].astype(np.int64)
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + b_done[edges[a_group]]] = self.written[leads(a_group), a]
        written[np.arange(len(b)) + a_done[edges[b_group + 1]]] = self.written[2 * leads(b_group), b]

        n_a, n_b, n_bytes = (np.bincount(text_of, weights, len(texts)).astype(np.int64) for weights in (a_counts, b_counts, self.bytes_of(words)))
        ends = np.cumsum(n_bytes)
        link_at, token_at = np.append(0, np.searchsorted(cuts, ends, side="right")), np.append(0, np.cumsum(n_a + n_b))
        n_groups = np.diff(group[np.append(0, ends)])
        for i in range(len(texts)):
            own = links[link_at[i] : link_at[i + 1]]
            yield int(n_a[i]), int(n_b[i]), int(n_groups[i]), len(own), "".join(written[token_at[i] : token_at[i + 1]].tolist())[1:], *np.unique(own, return_counts=True)

    def bytes_of(self, words: np.ndarray) -> np.ndarray:
        """The bytes of each word."""
        total = np.append(0, np.cumsum(self.first.sizes))
        return total[self.first.starts[words + 1]] - total[self.first.starts[words]]


@lru_cache(maxsize=1)
def aligner(bpe: str, pieces: bytes) -> Aligner:
    """One for all tasks that a process works on."""
    return Aligner(bpe, pieces)


def align_tokens(docs: DataFrame, bpe_file: str | None = None, piece_file: str | None = None, text: str = "text") -> DataFrame:
    """Per row, the other columns of ``docs`` and how the tokens of its text lie to each other.

    A blank goes before the text for both tokenizers, and special strings inside it are plain text. ``groups`` lists the
    smallest stretches that both cut out, as ``a1,a2|b1;a3|b2`` with the ids of either; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``
    count tokens, groups, and pairs of tokens that share a byte. ``links`` has each linked pair of ids once (first id * 2^15 +
    second), ``times`` how often. NULL and empty texts, and those that the tokens don't give back byte by byte, have no tokens.
    By default the files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. A column of
    ``docs`` named like a result is replaced.
    """
    with open(bpe_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        bpe = f.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    results = T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, times array<int>")
    names = results.names
    kept = [f for f in docs.schema.fields if f.name not in (text, *names)]
    arrow = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int32())] * 2

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy()) // AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for a, b in zip(bounds, bounds[1:]):
                found = zip(*aligner(bpe, pieces).align(texts[a:b].to_pylist()))
                others = [batch.column(f.name)[a:b] for f in kept]
                yield pa.RecordBatch.from_arrays([*others, *(pa.array(c, t) for c, t in zip(found, arrow))], [f.name for f in kept] + names)

    return docs.select(*[F.col(f.name) for f in kept], F.col(text).alias("_text")).mapInArrow(aligned, T.StructType(kept + results.fields))


def count_links(aligned: DataFrame) -> DataFrame:
    """``link``, in how many documents it occurs, and whether no other link of its first token does in more."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            links, n = np.unique(np.concatenate([np.empty(0, np.int32), *rows["links"]]), return_counts=True)
            yield pd.DataFrame({"link": links, "n": n})

    counts = aligned.select("links").mapInPandas(counted, "link int, n long").groupBy("link").agg(F.sum("n").alias("n"))
    first = F.shiftrightunsigned("link", 15)
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(first)))


def sums(table: Broadcast) -> Callable[..., Column]:
    """A function of a row's links and their times: how many are the best of their token, and the sum of their counts."""

    @F.pandas_udf("n_best long, count_sum long")
    def looked_up(links: pd.Series, times: pd.Series) -> pd.DataFrame:
        keys, n, best = table.value
        found = []
        for x, k in zip(links, times):
            at = np.minimum(np.searchsorted(keys, x), len(keys) - 1)
            k = k * (keys[at] == x)
            found.append((int(k[best[at]].sum()), int((n[at] * k).sum())))
        return pd.DataFrame(found, columns=["n_best", "count_sum"])

    return looked_up


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``count_sum``, the sum over a row's links of how many documents hold each, and ``n_best``, how many of its links are the
    most common of their first token. ``aligned`` is read twice and should be stored; its ``links`` and ``times`` are dropped.

    Counts are looked up in shares of bounded size, one after another; vocabularies like these rarely need a second.
    """
    counts = stored(count_links(aligned), "link-counts")
    shares = max(1, -(-counts.count() // COUNTS))
    kept = [c for c in aligned.columns if c not in ("n_best", "count_sum")]
    rows = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for share in range(shares):
        part = counts.where(F.pmod("link", F.lit(shares)) == share).toPandas().sort_values("link")
        part = part if len(part) else pd.DataFrame({"link": [-1], "n": [0], "best": [False]})
        table = rows.sparkSession.sparkContext.broadcast((part["link"].to_numpy(np.int32), part["n"].to_numpy(np.int64), part["best"].to_numpy(bool)))
        added = rows.withColumn("_more", sums(table)("links", "times"))
        rows = added.withColumns({c: F.col(c) + F.col("_more")[c] for c in ("n_best", "count_sum")}).drop("_more")
        rows = stored(rows, "link-sums") if share + 1 < shares else rows
    return rows.drop("links", "times")
