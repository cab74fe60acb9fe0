"""Secrets and personal data against the patterns' definitions. All keys, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from starmart.llm.personal_data import find_personal_data, model_spans, plain_spans, trained
from starmart.llm.secret_scan import find_secrets


def secrets(text: str) -> list[tuple[str, int, int]]:
    assign = re.finditer(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secrets(spark):
    draw = random.Random(2)
    parts = ["token", "secret", "=", ":", " ", "'", '"', "abcdefgh12", "x", "é", "😀", "AKIA", "ABCDEFGHIJKL9", "deadbeef" * 4, "\n", ".", "0a"]
    texts = {i: "".join(draw.choices(parts, k=draw.randint(0, 25))) for i in range(1500)}
    texts |= {5000: None, 5001: "key ghp_R8sK2mZ0qLw7Yc4Tn1Vx9Bd3Hf6Jg5Pa0Se!", 5002: "see /articles/2024/some-long-title-of-a-page-here", 5003: "token=" + "a1" * 30000}
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: [tuple(s) for s in r.plain_spans] for i, r in found.items()} == {i: secrets(t or "") for i, t in texts.items()}
    assert [tuple(s) for s in found[5001].spans] == [("random", 4, 43)] and found[5002].spans == []


def test_secrets_after_an_equals_sign(spark):
    key = "R8sK2mZ0qLw7Yc4Tn1Vx9Bd3Hf6Jg5Pa0SeUi+/o"  # made up for the test
    texts = [f"AWS_SECRET_ACCESS_KEY={key}\n", f"see https://files.example/a?name=b&sig={key}==&v=1", f"{key}= and x={key}"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[texts[r.doc_id][s.start : s.end] for s in r.spans] for r in sorted(found)] == [[key], [key + "=="], [key + "=", key]]


def test_many_strings_in_one_text(spark):
    # Made up: lists of hashes and of ordinary names, as lock files have them.
    lines = [f"{i:064x}\n" if i % 2 else f"some-package-name-{i:09d}\n" for i in range(100_000)]
    start = time.monotonic()
    (row,) = find_secrets(spark.createDataFrame([(1, "".join(lines))], "doc_id long, text string")).collect()
    assert time.monotonic() - start < 60
    assert [s.start for s in row.plain_spans] == [i // 2 * (65 + 28) + 28 for i in range(1, 100_000, 2)]


def personal(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    luhn = lambda d: sum(c if i % 2 == 0 else sum(divmod(2 * c, 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_personal_data_patterns():
    draw = random.Random(3)
    for _ in range(20000):
        text = "".join(draw.choices("a1.@-+ ()_9", k=draw.randint(1, 40)))
        assert plain_spans(text) == personal(text)
    assert plain_spans("9" * 200_000 + "a" * 200_000) == []
    assert plain_spans("0" * 5000 + "1.1.1.1 " + "9" * 5000 + ".1.1.1") == [("ip", 0, 5007)]


def test_personal_data_model(spark):
    model = trained()
    found = lambda text: [(kind, text[a:b]) for kind, a, b in model_spans([text], model)[0]]
    assert found("call (020) 7946-0018 now") == [("phone", "(020) 7946-0018")]
    assert found("number 219-09-9999.") == [("id", "219-09-9999")]
    assert found("on 2026-09-01 at 12:30 there were 10 of 20, not 9807915762804490") == []
    rows = find_personal_data(spark.createDataFrame([(1, None), (2, "mail a.b@c.de"), (2, "mail a.b@c.de")], "doc_id long, text string")).collect()
    assert [[tuple(s) for s in r.spans] for r in sorted(rows)] == [[], [("email", 5, 13)], [("email", 5, 13)]]
