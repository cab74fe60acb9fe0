"""Quality rules and model: exact counts, adaptive limits, and accuracy on documents not trained on."""

from __future__ import annotations

from collections import Counter

import numpy as np

from starmart.llm.chain_model import ChainModel
from starmart.llm.jobs import score_documents
from starmart.llm.quality_rules import apply_quality_rules, repeated_words


def test_repeated_words_equal_a_plain_count():
    draw = np.random.default_rng(0)
    for size in range(1, 60):
        words = [b"%d" % x for x in draw.integers(0, 5, size)]
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        assert repeated_words(words) == len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})


def test_rules_adapt_to_the_group(spark):
    plain = [" ".join(f"word{100 + i * j % 797}" for j in range(1, 80)) for i in range(1, 40)]
    marked = [" ".join(f"#x{100 + i * j % 797}" for j in range(1, 80)) for i in range(1, 40)]  # usual in a group where all are so
    rows = [(i, t, "en", "a") for i, t in enumerate(plain)] + [(100 + i, t, None, "b") for i, t in enumerate(marked)]
    rows += [(200, marked[0], "en", "a"), (201, None, "en", None), (202, "short", "en", "a"), (203, "same words here " * 30, "en", "a"), (0, plain[0], "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    from starmart.llm import quality_rules as q

    measured = q.measure(docs)
    judged = {r.doc_id: r for r in q.judge(measured, q.limits(measured, least_rows=10)).collect()}
    assert all(judged[i].kept for i in (*range(39), *range(100, 139)))
    assert not any(judged[i].kept for i in range(200, 204))
    assert [judged[i].base_failed for i in range(200, 204)] == [False, True, True, True]
    assert apply_quality_rules(docs).count() == len(rows) and apply_quality_rules(docs.limit(0)).count() == 0


def test_small_groups_keep_their_style(spark):
    text = lambda mark, i: " ".join(f"{mark}x{100 + i * j % 797}" for j in range(1, 80))
    rows = [(i, text("", i), "en", "plain") for i in range(1, 301)] + [(1000 + i, text("#", i), "en", "marked") for i in range(1, 31)]
    rows += [(2000, text("####", 7), "en", "single"), (2001, text("#", 7), "en", "plain")]
    judged = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, kept in judged.items() if not kept and i < 2000] == []
    assert not judged[2000] and not judged[2001]


def test_model_on_held_out_documents(spark, sf001):
    scored = score_documents(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    good, bad = scored[scored.quality == 1], scored[scored.quality == 0]
    assert (good.predicted == 1).mean() > 0.95 and (bad.predicted == 0).mean() > 0.7
    assert scored.score.between(0, 1).all() and len(bad) > 3


def test_chain_model_equals_all_paths():
    draw = np.random.default_rng(3)
    model, lengths = ChainModel(np.zeros((1, 2)), draw.normal(size=(2, 2))), np.array([3, 1, 4])
    scores = draw.normal(size=(8, 2))
    chance, best = model.marginals(scores, lengths)[0], model.best(scores, lengths)
    for start, n in ((0, 3), (3, 1), (4, 4)):
        paths = np.array(np.meshgrid(*[[0, 1]] * n, indexing="ij")).reshape(n, -1).T
        value = np.array([sum(scores[start + t, s] for t, s in enumerate(p)) + sum(model.moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weight = np.exp(value) / np.exp(value).sum()
        assert np.allclose(chance[start : start + n, 1], weight @ paths)
        assert best[start : start + n].tolist() == paths[value.argmax()].tolist()
