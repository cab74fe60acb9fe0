"""Removal of runs of lines that occurred before, in the same document or an earlier one.

A *stretch* is the shortest run of lines from a given line, forwards or backwards, with at least ``min_words`` words. Its
fingerprint is the least of its lines' hashes (winnowing): any repeated run that is long enough holds a whole stretch, and
equal stretches have equal fingerprints. Stretches whose fingerprint also lies elsewhere are joined with the first place of
the same lines, and mark their own unless they are the first. Forward and backward stretches together reach both ends of a run.

All work is done with DataFrame operations. Only hashes are exchanged until the texts are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["_doc", "_text"]


def with_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows of equal id and text are one document."""
    return docs.withColumns({"_doc": F.col(doc_id), "_text": F.xxhash64(text)})


def stretches(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """The stretches of each document: first and last line, fingerprint, the line it comes from, and a hash of all lines."""
    measured = F.transform(F.split(text, "\n"), lambda line: F.struct(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"), F.md5(line).alias("hash")))
    whole = with_key(docs.where(F.col(text).isNotNull()), doc_id, text).select(*KEY, measured.alias("_lines"))
    lines = whole.groupBy(*KEY).agg(F.first("_lines").alias("_lines")).select(*KEY, F.posexplode("_lines").alias("line", "_line"))
    # Lines without a word have no hash and no place of their own.
    lines = lines.select(*KEY, "line", F.col("_line.words").alias("words"), F.when(F.col("_line.words") > 0, F.col("_line.hash")).alias("hash"))
    of_doc = Window.partitionBy(*KEY)
    lines = lines.withColumn("end", F.sum("words").over(of_doc.orderBy("line"))).withColumn("start", F.col("end") - F.col("words"))
    ahead = of_doc.orderBy("start").rangeBetween(0, min_words - 1)
    behind = of_doc.orderBy("end").rangeBetween(1 - min_words, 0)
    worded = lambda value: F.when(F.col("hash").isNotNull(), value)

    def stretch(window: Window) -> Column:
        content = F.concat_ws("", F.collect_list("hash").over(window))
        return F.struct(
            F.min(worded(F.col("line"))).over(window).alias("first"), F.max(worded(F.col("line"))).over(window).alias("last"),
            F.min(worded(F.struct(F.xxhash64("hash").alias("hash"), "line"))).over(window).alias("least"),
            F.xxhash64(content).alias("content"), F.xxhash64(F.lit(1), content).alias("content_too"),
            (F.max("end").over(window) - F.min("start").over(window)).alias("words"),
        )

    both = lines.select(*KEY, "hash", "words", stretch(ahead).alias("ahead"), stretch(behind).alias("behind")).where("hash IS NOT NULL")
    either = F.when(F.col("words") >= min_words, F.array("ahead")).otherwise(F.array("ahead", "behind"))
    return both.select(*KEY, F.explode(either).alias("s")).select(*KEY, "s.*").where(F.col("words") >= min_words).drop("words")


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """The runs of lines to delete: ``_doc``, ``_text`` and ``runs``, an ordered array of first and last line."""
    found = stretches(docs, doc_id, text, min_words).checkpoint()
    at = F.struct(*KEY, "least.line")
    places = found.groupBy("least.hash").agg(F.min(at).alias("a"), F.max(at).alias("b")).where("a != b")
    shared = found.withColumn("hash", F.col("least.hash")).join(places, "hash", "left_semi")
    # Earlier means a smaller id, then an earlier line; documents without an id come last.
    place = F.struct(F.col("_doc").isNull().alias("none"), *KEY, "first")
    origins = shared.groupBy("content", "content_too").agg(F.min(place).alias("origin"))
    later = shared.join(origins, ["content", "content_too"]).where(place != F.col("origin")).select(*KEY, "first", "last")
    in_order = Window.partitionBy(*KEY).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(in_order))
    runs = apart.groupBy(*KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50, removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` with every later repeat of a run of lines deleted, and the number of lines deleted as ``removed``.

    A run counts from ``min_words`` words on; lines without a word neither join nor part runs, and those at a run's edge stay. The first place of each
    run stays, by ascending id and line. All rows are kept, those left without text too (their text is empty); rows
    that repeat an id and text are treated alike, and NULL texts stay NULL.
    """
    runs = repeated_runs(docs, doc_id, text, min_words).select(F.col("_doc").alias("_doc_of"), F.col("_text").alias("_text_of"), "runs")
    same = F.col("_doc").eqNullSafe(F.col("_doc_of")) & (F.col("_text") == F.col("_text_of"))
    joined = with_key(docs, doc_id, text).join(runs, same, "left")
    lines = F.split(text, "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["last"] + 1))
    ends = F.concat(F.transform("runs", lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda x: F.slice(lines, x["a"] + 1, x["b"] - x["a"])))
    gone = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    found = F.col("runs").isNotNull()
    return joined.withColumns({
        text: F.when(found, F.array_join(kept, "\n")).otherwise(F.col(text)),
        removed: F.when(found, gone).otherwise(0),
    }).drop(*KEY, "_doc_of", "_text_of", "runs")
