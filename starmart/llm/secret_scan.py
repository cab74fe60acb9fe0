"""Secrets in texts: patterns for known forms, and randomness tests for other strings that look like keys.

A key is drawn at random from the alphabet of its encoding, and ordinary strings are not. Long strings of letters and
digits are tested for that in three ways. A string counts as ordinary once a test rejects randomness, with limits that keep
the share of true keys among the rejected below ``false_share`` in each encoding and band of lengths.

All work is done with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern, its group that must have the least length (0: the whole match), and that length. Java syntax.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# An = belongs to a string only as padding at its end, so the value in NAME=value is a string of its own.
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:=++(?![A-Za-z0-9+/_-]))?"
# Encoding, the strings that it can have produced, its alphabet in order, and the least length at which the tests tell
# ordinary strings from random ones.
ENCODINGS = [
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 32),
    ("base32", r"^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567", 24),
    ("base64", r"^[A-Za-z0-9+/_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 20),
]
# Evidence against randomness is kept in steps of a quarter of a power of ten.
STEPS = 4
# Lengths that are summed up together.
BLOCK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """The sum of an array up to each of its elements, by the sums of blocks before it and the part of its own block."""
    total = lambda items: F.aggregate(items, F.lit(0), lambda s, x: s + x)
    block = lambda i: F.floor(i / BLOCK).cast("int")
    sums = F.transform(F.sequence(F.lit(0), block(F.size(numbers))), lambda b: total(F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK))))
    before = lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b)))
    within = lambda i: total(F.slice(numbers, block(i) * BLOCK + 1, i % BLOCK + 1))
    return bound(bound(sums, before), lambda start: F.transform(numbers, lambda _, i: F.get(start, block(i)) + within(i)))


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches as an array of kind, start, end and matched text, in order, less those with too short a group.

    Each find takes the text before a match along, so that the lengths of what came before add up to its start.
    """
    step = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    part = lambda i: F.regexp_extract_all(text, step, F.lit(i))
    found = F.arrays_zip(part(1).alias("gap"), part(2).alias("found"), part(2 + group).alias("value"))

    def spans(found: Column) -> Column:
        lengths = F.transform(found, lambda x: F.char_length(x["gap"]) + F.char_length(x["found"]))
        placed = F.arrays_zip(found.alias("m"), bound(lengths, running_totals).alias("end"))
        long_enough = F.filter(placed, lambda x: (x["m"]["found"] != "") & (F.char_length(x["m"]["value"]) >= least))
        return F.transform(long_enough, lambda x: F.struct(F.lit(kind).alias("kind"), (x["end"] - F.char_length(x["m"]["found"])).alias("start"), x["end"].alias("end"), x["m"]["found"].alias("found")))

    return F.when(text.rlike(pattern), bound(found, spans)).otherwise(F.array().cast("array<struct<kind: string, start: int, end: int, found: string>>"))


def tail(z: Column) -> Column:
    """The chance of a normal value at least this far from 0 on either side (a close approximation)."""
    return bound(z, lambda z: F.exp(-0.717 * F.abs(z) - 0.416 * z * z))


def evidence(string: Column, alphabet: str) -> Column:
    """Steps of evidence that a string's symbols are not drawn at random from the alphabet."""
    n, size = F.char_length(string).cast("double"), len(alphabet)
    total = lambda items, value: F.aggregate(items, F.lit(0.0), lambda s, x: s + value(x))
    free, middle, spread = size - 1, (size - 1) / 2, (size * size - 1) / 12

    def tested(symbols: Column) -> Column:
        squares = total(F.array_distinct(symbols), lambda c: F.pow(n - F.char_length(F.replace(string, c, F.lit(""))), F.lit(2)))
        uniform = (F.cbrt((size / n * squares - n) / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
        values = F.transform(symbols, lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)
        pairs = lambda v: F.zip_with(v, F.slice(v, F.lit(2), F.size(v)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return bound(bound(values, pairs), lambda p: steps(uniform, F.slice(p, F.lit(1), F.size(p) - 1)))

    def steps(uniform: Column, neighbours: Column) -> Column:
        changes = total(neighbours, lambda x: ((x["a"] >= size / 2) != (x["b"] >= size / 2)).cast("double"))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = total(neighbours, lambda x: (x["a"] - middle) * (x["b"] - middle)) / spread / F.sqrt(n - 1)
        least = bound(F.array(tail(F.greatest(uniform, F.lit(0.0))), tail(runs), tail(serial)), F.array_min)
        return F.floor(-STEPS * F.log10(F.greatest(F.least(F.lit(1.0), 3 * least), F.lit(1e-40)))).cast("int")

    return bound(F.split(string, ""), tested)


def candidates(text: Column) -> Column:
    """Long strings of letters and digits with their encoding, band of lengths and evidence against randomness."""
    strings = F.filter(matches(text, "random", STRING, 0, 20), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))

    def tested(s: Column) -> Column:
        of = None
        for name, form, alphabet, least in ENCODINGS:
            bare = F.rtrim(F.translate(s["found"], "-_", "+/"), F.lit("="))
            bare = F.lower(bare) if alphabet.islower() else bare
            result = F.struct(F.lit(name).alias("encoding"), (F.char_length(bare) >= least).alias("told"), bound(bare, lambda b: evidence(b, alphabet)).alias("evidence"))
            of = F.when(s["found"].rlike(form), result) if of is None else of.when(s["found"].rlike(form), result)
        band = F.floor(F.log2(s["end"] - s["start"])).cast("int")
        inside = F.lit(False)  # a match of letters and digits alone lies within one such string
        for _, pattern, group, _ in PATTERNS:
            inside = inside if group else inside | s["found"].rlike(pattern)
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), band.alias("band"), of.alias("of"), inside.alias("known"))

    return F.filter(F.transform(strings, tested), lambda s: s["of"]["told"])


def rejection_limits(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """The evidence from which strings count as ordinary, per encoding and band of lengths (Benjamini-Hochberg).

    Counts by step of evidence stand for the sorted list of chances, so no group of strings meets in one task.
    """
    strings = docs.select(F.explode(candidates(F.col(text))).alias("s")).select("s.of.encoding", "s.band", "s.of.evidence")
    counts = strings.groupBy("encoding", "band", "evidence").count()
    group = Window.partitionBy("encoding", "band")
    ranked = counts.withColumn("above", F.sum("count").over(group.orderBy(F.desc("evidence")))).withColumn("total", F.sum("count").over(group))
    rejected = F.pow(F.lit(10.0), -F.col("evidence") / STEPS) <= false_share * F.col("above") / F.col("total")
    return ranked.where(rejected).groupBy("encoding", "band").agg(F.min("evidence").alias("limit"))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "spans", plain: str = "plain_spans", false_share: float = 0.01) -> DataFrame:
    """Add the spans of secrets in each whole text (replacing columns of those names).

    Spans have kind, start and end in code points, the end exclusive, ordered by start. ``plain`` holds those of the
    patterns; ``into`` adds strings that look random where no pattern matched. NULL and empty texts have none. Every
    row is kept.
    """
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.lit([k for k, *_ in PATTERNS] + ["random"]), s["kind"]).alias("rank"), s["kind"], s["end"]))
    ordered = lambda spans: F.transform(F.array_sort(bare(spans)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    whole = F.coalesce(F.col(text), F.lit(""))
    # One row: a limit for each encoding and band, of which there are at most a hundred.
    limits = rejection_limits(docs, text, false_share).agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "encoding", "band"), "limit"))).alias("_limits"))
    scanned = docs.withColumns({"_plain": F.concat(*(matches(whole, *p) for p in PATTERNS)), "_strings": candidates(whole)}).crossJoin(F.broadcast(limits))
    wide = F.filter("_plain", lambda p: p["kind"].isin([k for k, _, group, _ in PATTERNS if group]))
    scanned = scanned.withColumn("_wide", wide)
    limit = lambda s: F.coalesce(F.try_element_at("_limits", F.concat_ws(":", s["of"]["encoding"], s["band"])), F.lit(1000))
    apart = lambda s: ~s["known"] & ~F.exists("_wide", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))
    random = F.filter("_strings", lambda s: (s["of"]["evidence"] < limit(s)) & apart(s))
    every = F.concat(F.transform("_plain", lambda s: F.struct(s["kind"], s["start"], s["end"])), F.transform(random, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return scanned.withColumns({plain: ordered(F.col("_plain")), into: ordered(every)}).drop("_plain", "_wide", "_strings", "_limits")
