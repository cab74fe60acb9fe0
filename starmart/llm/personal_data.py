"""Personal data in texts: patterns for the plain forms, and a trained sequence model for other spellings.

The model is a conditional random field over the shapes of words. A sequence is a run of neighbouring words that hold a
digit or an @; words without either are never personal data here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chain_model import ChainModel, train

KINDS = ["email", "ip", "card", "phone"]
STATES = ["other", "email", "phone", "id"]
BLANK = r"\x20\t-\r"
MARKED = re.compile(rf"(?<![^{BLANK}])[^{BLANK}0-9@]*+[0-9@][^{BLANK}]*")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

# A small labelled table, made up for training: runs of words, with personal data in brackets after its kind.
EXAMPLES = """
[phone (020) 7946-0018] | [phone 555-0142] | [phone (555) 010-4477] | [phone 020-7946-0958] | [phone 0151-496-0123]
[phone 01632 960-983] | [phone (0131) 496-0071] | [phone 555-0199], 2 | at 9 [phone (907) 555-0110] | [phone 212-555-0187].
[phone 030-23125-001] | [phone (089) 99998-017] | [phone 555.010.0123] | [phone 212.555.0166] | 12: [phone 646-555-0135]
[id 078-05-1120] | [id 219-09-9999] | [id 457-55-5462], | 7 [id 123-45-6789] | [id 987-65-4320] | [id 001-01-0001]
[id GB29NWBK60161331926819] | [id DE89370400440532013000] | [id FR1420041010050500013M02606] | [id ES9121000418450200051332]
[email jo@localhost] | [email anna@[10.0.0.7]] | [email "sam.lee"@example.org] | [email émile@exemple.fr] | 3 [email root@db1]
3. | 4.0. | 1998 | 2026-09-01 | 12:30 | 9807915762804490 | 4845168114407329 5 | 7,500 | 1/2 | 0.25 | 10% | 3rd | 24be64439e3e
v2.1 | 2024-11-30 17:05 | 1990-2000 | 12-14 | 3-4 | #17 | A4 | 5927243074273351!! | 04dbebab91ab85687d33eeaaf9ac699e1188f962
97.51.17.173 | 999.1.2.3 | 20th 3 | 100,000 | 1.5-2.5 | 64-bit | 19-20 | @ | @home | 8@ | 1600-1700 | 473696257 | 2.0.1 | 30.11.2026
1 2 3 | 4 5 6 7 | 10 20 30 | 3.14159 | 1e-6 | 2x4 | 16:9 | $5 | 50-60% | 2026/09/01 | 9-5 | 24/7 | 360-degree | 0810992847249404
9233A8ECF7C5B09FE5949719B6B82BC439E9329B | MP3 | H2O | x86-64 | 1-0 | 21-12-1999 | 01-02-2003 | 12.12.2012 | 978-3-16-148410-0
"""


def card_number(digits: str) -> bool:
    """16 to 19 digits with a right check digit (Luhn)."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Email addresses, IPv4 addresses, card numbers and international phone numbers, by kind and then start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if card_number("".join(DIGITS.findall(m[0])))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return found


@lru_cache(maxsize=100_000)
def shape(word: str) -> tuple[float, ...]:
    """Features of a word's shape."""
    groups = DIGITS.findall(word)
    digits, letters = sum(map(len, groups)), sum(map(str.isalpha, word))
    sizes = [len(g) for g in groups]
    return tuple(map(float, (
        1, "@" in word[1:-1], word.startswith("@"), word.startswith("("), "-" in word, "." in word, ":" in word or "/" in word, "," in word[:-1],
        letters == 0, 0 < letters <= 3, letters > 3, word[:2].isalpha() and word[:2].isupper() and digits > 10,
        digits <= 2, 3 <= digits <= 4, 5 <= digits <= 8, digits == 9, 10 <= digits <= 12, digits > 12,
        len(groups) == 1, len(groups) == 2, len(groups) == 3, len(groups) > 3, sizes == [3, 2, 4], sizes[-1:] == [4], min(sizes, default=0) >= 3,
        len(groups) > 1 and max(sizes) <= 2, sizes[:1] == [4] and len(groups) > 1, "%" in word or "$" in word,
    )))


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The word without punctuation around it."""
    while end - start > 1 and not (text[end - 1].isalnum() or text[end - 1] in ")]"):
        end -= 1
    while end - start > 1 and not (text[start].isalnum() or text[start] in '(@"'):
        start += 1
    return start, end


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Neighbouring words with a digit or an @."""
    found: list[list[tuple[int, int]]] = []
    last = -9
    for m in MARKED.finditer(text):
        if m.start() != last + 1:
            found.append([])
        found[-1].append(trimmed(text, *m.span()))
        last = m.end()
    return found


def trained(examples: str = EXAMPLES) -> ChainModel:
    """The sequence model, fitted to a labelled table."""
    features, states, lengths = [], [], []
    for run in re.split(r" \| |\n", examples.strip()):
        lengths.append(0)
        for kind, inside, word in re.findall(r"\[(email|phone|id) ((?:[^\[\]]|\[[^\]]*\])+)\]\S*|(\S+)", run):
            for w in (inside or word).split():
                features.append(shape(w[slice(*trimmed(w, 0, len(w)))]))
                states.append(STATES.index(kind or "other"))
                lengths[-1] += 1
    return train(np.array(features), np.array(states), np.array(lengths), len(STATES), rounds=400)


def model_spans(texts: list[str], model: ChainModel) -> list[list[tuple[str, int, int]]]:
    """What the model finds in each text: neighbouring words of one kind are one span."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    where = [(i, run) for i, text in enumerate(texts) for run in runs(text)]
    if not where:
        return found
    words = np.array([shape(texts[i][a:b]) for i, run in where for a, b in run])
    states = iter(model.best(words @ model.weights, np.array([len(run) for _, run in where])).tolist())
    for i, run in where:
        before = 0
        for a, b in run:
            state = next(states)
            if state and state == before:
                found[i][-1] = (STATES[state], found[i][-1][1], b)
            elif state:
                found[i].append((STATES[state], a, b))
            before = state
    return found


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", plain: str = "plain_spans") -> DataFrame:
    """Add the spans of personal data in each whole text (replacing columns of those names).

    Spans have kind, start and end in code points, the end exclusive. ``plain`` holds those of the patterns, by kind and
    start; ``into`` holds these and then what the model adds where no pattern matched. NULL and empty texts have none.
    Every row is kept.
    """
    model = trained()
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {spans}, every {spans}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        as_rows = lambda found: [dict(zip(("kind", "start", "end"), s)) for s in found]
        for rows in batches:
            texts = [t or "" for t in rows]
            sure = [plain_spans(t) for t in texts]
            more = [[s for s in found if all(s[2] <= a or b <= s[1] for _, a, b in known)] for known, found in zip(sure, model_spans(texts, model))]
            yield pd.DataFrame({"plain": [as_rows(a) for a in sure], "every": [as_rows(a + b) for a, b in zip(sure, more)]})

    found = docs.withColumn("_found", find(F.col(text)))
    return found.withColumns({plain: F.col("_found.plain"), into: F.col("_found.every")}).drop("_found")
