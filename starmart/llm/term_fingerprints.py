"""Document fingerprints from terms of middling frequency (I-Match).

The lexicon holds the terms found in neither too few nor too many documents. Random subsets of it, from large to small, each
give one part of a fingerprint: a hash of the document's distinct terms in that subset. Small edits change few terms, so
many subsets, and with them many parts, stay as they were. Smaller subsets suit longer texts.

All work is done with DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import run_dir

# How many subsets there are of each size, as one term in so many.
SUBSETS = [(16, 16), (16, 64), (16, 256), (16, 1024)]
RATES = [rate for n, rate in SUBSETS for _ in range(n)]
# Each part is a hash of 16 bits, so four fit in a long.
DIGITS = 4
PACKS = [f"_pack{i}" for i in range(len(RATES) // 4)]
ABSENT = "0" * DIGITS


def terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text: what lies between blanks and punctuation, in lower case."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda t: F.xxhash64(t)))


def build_lexicon(docs: DataFrame, text: str = "text", least_share: float = 0.002, most_share: float = 0.2) -> DataFrame:
    """The terms in at least ``least_share`` and two, and at most ``most_share`` of the distinct texts.

    Copies of a text count as one, so that a text's terms stay in the lexicon however often it occurs. The hash of a term in each subset is packed into the columns of PACKS, with 0 where the term isn't in it. The lexicon has at
    most the mean number of distinct terms of a document divided by ``least_share`` rows, whatever the size of the corpus, so
    it can be sent to every task.
    """
    spark = docs.sparkSession
    texts = docs.where(F.char_length(text) > 0).select(F.col(text).alias("_text"), F.xxhash64(text).alias("_whole"))
    # Only hashes are brought together. Each of n copies then counts as 1 / n, and the sums are whole numbers but for rounding.
    copied = run_dir(spark, "copied-texts")
    texts.groupBy("_whole").agg(F.count("*").alias("copies")).where("copies > 1").write.parquet(copied)
    weighed = texts.join(spark.read.parquet(copied), "_whole", "left").withColumn("part", 1 / F.coalesce("copies", F.lit(1)))
    found = weighed.select("part", F.explode(terms(F.col("_text"))).alias("term")).groupBy("term").agg(F.round(F.sum("part")).alias("n"))
    size = texts.agg(F.count_distinct("_whole").alias("size"))
    band = found.crossJoin(size).where((F.col("n") >= F.greatest(least_share * F.col("size"), F.lit(2))) & (F.col("n") <= F.greatest(most_share * F.col("size"), F.lit(2))))

    def part(i: int) -> Column:
        drawn = F.xxhash64("term", F.lit(i))
        return F.when(F.pmod(drawn, F.lit(RATES[i])) == 0, F.shiftleft(F.shiftrightunsigned(drawn, 48), 16 * (i % 4))).otherwise(0)

    packs = [reduce(Column.bitwiseOR, (part(4 * i + k) for k in range(4))).alias(c) for i, c in enumerate(PACKS)]
    folder = run_dir(spark, "lexicon")
    band.select("term", *packs).write.parquet(folder)
    return spark.read.parquet(folder)


def fingerprint(docs: DataFrame, lexicon: DataFrame, ids: list[str], text: str = "text", into: str = "fingerprint") -> DataFrame:
    """The columns ``ids`` of each row and the fingerprint of its text.

    Equal texts have equal fingerprints. The first part is a hash of the whole text, so that texts without terms of the lexicon
    differ as well. NULL texts count as empty. Every row gives one, repeated ones too.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*ids, F.monotonically_increasing_id().alias("_row"), F.xxhash64(whole).alias("_whole"), terms(whole).alias("_terms"))
    known = rows.select(*ids, "_row", "_whole", F.explode("_terms").alias("term")).join(F.broadcast(lexicon), "term", "left")
    # A hash of distinct terms in any order: they need not be brought together and sorted.
    found = known.groupBy(*ids, "_row", "_whole").agg(*(F.bit_xor(c).alias(c) for c in PACKS))
    digits = lambda value: F.lpad(F.hex(F.coalesce(value, F.lit(0))), 16, "0")
    return found.select(*ids, F.concat(F.substring(digits(F.col("_whole")), 1, DIGITS), *(digits(F.col(c)) for c in PACKS)).alias(into))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts among those that either fingerprint has, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.lit(DIGITS * len(RATES) + 1), F.lit(DIGITS))
    pairs = F.transform(starts, lambda i: F.struct(F.substr(a, i, F.lit(DIGITS)).alias("a"), F.substr(b, i, F.lit(DIGITS)).alias("b")))
    had = F.filter(pairs, lambda p: (p["a"] != ABSENT) | (p["b"] != ABSENT))
    return F.when(a == b, 1.0).otherwise(F.size(F.filter(had, lambda p: p["a"] == p["b"])) / F.size(had))
