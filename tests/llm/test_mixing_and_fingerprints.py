"""Mixing budgets, and fingerprints of copies, edits and other texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.jobs import count_document_tokens, mix_documents
from starmart.llm.source_mixing import leaf_budgets, mix, with_estimated_tokens
from starmart.llm.term_fingerprints import build_lexicon, fingerprint, likeness


def words():
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))


def test_shortages_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 5.0), ("b", "x", 50.0), ("b", None, 1000.0), ("c", "z", 10.0)], "d string, l string, supply double")
    found = {(r.d, r.l): r.budget for r in leaf_budgets(supply, ["d", "l"], {"d": {"a": 4}}, F.lit(300.0)).collect()}
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 5, ("b", "x"): 50, ("b", None): 135, ("c", "z"): 10})


def test_mix_meets_the_budgets(spark):
    rows = [(i, "w " * (i % 7), "en" if i % 4 else None, f"s{i % 3}") for i in range(6000)] + [(None, "w", "en", "s0"), (1, None, "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = mix(docs, ["lang", "source"], {"source": {"s1": 2, "s2": 0}}, words(), total_share=0.4, epochs=2).collect()
    total = sum(len((r[1] or "").split()) for r in rows)
    of = lambda lang, source: sum(r.n_tokens for r in drawn if (r.lang, r.source) == (lang, source))
    assert sum(r.n_tokens for r in drawn) == pytest.approx(0.4 * total, abs=40)
    assert of("en", "s2") == 0 and of(None, "s1") == pytest.approx(2 * of(None, "s0"), abs=20)
    assert len({(r.doc_id, r.epoch) for r in drawn}) == len(drawn) and {r.epoch for r in drawn} == {0, 1}
    assert mix(docs.limit(0), ["lang"], {}, words()).count() == 0


def test_documents_are_mixed_by_tokens(spark, sf001):
    drawn = mix_documents(spark, sf001).select("doc_id", "lang", "n_tokens")
    counted = count_document_tokens(spark, sf001).select("doc_id", F.col("n_tokens").alias("exact"))
    by_lang = drawn.join(counted, "doc_id").groupBy("lang").agg((F.sum("n_tokens") / F.sum("exact")).alias("off")).collect()
    assert len(by_lang) == 4 and all(r.off == pytest.approx(1, abs=0.02) for r in by_lang)


def test_mixed_documents_have_their_own_token_counts(spark, sf001):
    counted = count_document_tokens(spark, sf001).select("doc_id", F.col("n_tokens").alias("exact"))
    assert mix_documents(spark, sf001).join(counted, "doc_id").where("n_tokens != exact").isEmpty()


def test_estimates_of_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "é a", None), (4, "a b", None), (4, "a b", "de"), (None, "x", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = with_estimated_tokens(docs, ["lang"], lambda t: len(t.encode()), into="doc_id").collect()
    assert sorted((r.doc_id, r.lang or "") for r in found) == [(0, "en"), (0, "en"), (1, "de"), (3, ""), (3, "de"), (4, "")]


def test_fingerprints(spark):
    draw = random.Random(4)
    vocabulary = [f"term{i}" for i in range(3000)]
    texts = {i: " ".join(draw.choices(vocabulary, k=200)) for i in range(200)}
    edited = {1000 + i: t.rsplit(" ", 20)[0] + " new words" for i, t in texts.items()}
    rows = [*texts.items(), *edited.items(), (3000, texts[0]), (3001, None), (3002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprint(docs, build_lexicon(docs.where("doc_id < 1000")), ["doc_id"]).withColumn("text_id", F.col("doc_id") % 1000)
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert len(prints) == len(rows) and prints[3000] == prints[0] and prints[3001] == prints[3002]
    pairs = found.alias("a").join(found.alias("b"), F.expr("a.doc_id < 200 AND b.doc_id BETWEEN 1000 AND 1199 AND b.text_id IN (a.text_id, a.text_id + 1)"))
    near = pairs.groupBy(F.expr("a.text_id = b.text_id").alias("same")).agg(F.avg(likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))).alias("x"))
    found = {r.same: r.x for r in near.collect()}
    assert found[True] > 0.3 and found[False] < 0.05


def test_copies_do_not_push_terms_out_of_the_lexicon(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices([f"term{i}" for i in range(3000)], k=200)) for _ in range(200)]
    edited = texts[0].rsplit(" ", 20)[0] + " new words"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:1] * 200)] + [(1000, edited)], "doc_id long, text string")
    lexicon = build_lexicon(docs.where("doc_id < 1000"))
    assert sorted(r.term for r in lexicon.collect()) == sorted(r.term for r in build_lexicon(docs.where("doc_id < 200")).collect())
    prints = fingerprint(docs.where("doc_id IN (0, 1000)"), lexicon, ["doc_id"])
    pair = prints.alias("a").join(prints.alias("b"), F.expr("a.doc_id = 0 AND b.doc_id = 1000"))
    assert pair.select(likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))).first()[0] > 0.3
