"""Quality rules whose limits adapt to each language and source.

Each document is measured; the measures of a language and source are summarised in quantile sketches, and a
document far outside its own group's usual range is rejected. The fewer documents a group has, the more the ranges
of its language and of all documents count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.session import run_dir

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# Each measure, and the least spread that its usual range is taken to have.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
    "word_length": ("word_chars / n_words", 0.25),
}


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # else three numbers fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    return len(np.unique(np.concatenate([at, at + 1, at + 2])))


def counts_of(text: str) -> tuple[int, ...]:
    """The values of COUNTS; words are separated by the ASCII blanks."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated_words(words),
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([counts_of(t or "") for t in texts], columns=COUNTS, dtype="int64")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of COUNTS and MEASURES (replacing columns of those names); NULL texts count as empty."""
    counted = docs.withColumn("_counts", text_counts(F.col(text))).withColumns({c: F.col(f"_counts.{c}") for c in COUNTS}).drop("_counts")
    return counted.withColumns({m: F.expr(f"CASE WHEN n_words > 0 THEN {of} END") for m, (of, _) in MEASURES.items()})


def limits(measured: DataFrame, group: tuple[str, str] = ("lang", "source"), spreads: float = 4.0, least_rows: int = 200) -> DataFrame:
    """The usual range of each measure per group: the median plus or minus ``spreads`` interquartile ranges.

    Ranges of groups are blended by their number of documents with that of their first column's value, and these with that of
    all documents. A limit that lies outside the wider range counts for n / (n + 1), so a small group with a style of its own
    keeps it, but a single odd document does not vouch for itself. One that lies inside counts for n / (n + ``least_rows``), as
    a few similar documents do not show that others are wrong. NULL is a group of its own.
    """
    outer, inner = group
    sketches = measured.groupBy(outer, inner).agg(*(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = lambda *by: sketches.groupBy(*by).agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
    wider, all_rows = merged(outer).alias("o"), merged().alias("a")
    own = sketches.alias("i").join(wider, F.col(f"i.{outer}").eqNullSafe(F.col(f"o.{outer}"))).crossJoin(all_rows)

    def usual(sketch: Column, least: float) -> tuple[Column, Column]:
        low, middle, high = (F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.5, 0.75))
        reach = spreads * F.greatest(high - low, F.lit(least))
        return middle - reach, middle + reach

    found = [F.col(f"i.{outer}").alias(outer), F.col(f"i.{inner}").alias(inner)]
    for m, (_, least) in MEASURES.items():
        low, high = usual(F.col(f"a.{m}"), least)
        for level in ("o", "i"):
            n = F.kll_sketch_get_n_double(f"{level}.{m}")
            own_low, own_high = usual(F.col(f"{level}.{m}"), least)
            blend = lambda x, wide, outside: F.coalesce(wide + (x - wide) * n / (n + F.when(outside, 1).otherwise(least_rows)), wide)
            low, high = blend(own_low, low, own_low < low), blend(own_high, high, own_high > high)
        found.append(F.struct(low.alias("low"), high.alias("high")).alias(f"{m}_range"))
    return own.select(*found)


def judge(measured: DataFrame, ranges: DataFrame, group: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of them in repeated windows) and ``kept``."""
    ranges = ranges.select(*(F.col(c).alias(f"_{c}") for c in group), *(f"{m}_range" for m in MEASURES))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(F.col(m).between(F.col(f"{m}_range.low"), F.col(f"{m}_range.high")), F.lit(True))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.join(ranges, same, "left").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & usual)
    return judged.drop(*(f"_{c}" for c in group), *(f"{m}_range" for m in MEASURES))


def apply_quality_rules(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Measure and judge documents: all columns and rows of ``docs`` with COUNTS, MEASURES, ``base_failed`` and ``kept``.

    Texts are measured once: the measured rows are checkpointed before their quantiles are taken. With
    ``keep_text`` false the text column is left out. Empty and NULL texts fail; repeated rows are judged alike.
    """
    measured = measure(docs, text)
    measured = (measured if keep_text else measured.drop(text)).checkpoint()
    folder = run_dir(docs.sparkSession, "quality-ranges")
    limits(measured).write.parquet(folder)  # a row for each language and source, whose size the join then knows
    return judge(measured, docs.sparkSession.read.parquet(folder))
