"""Byte-level BPE vocabularies read from a tokenizer's JSON file.

A text splits into *chunks*: a run of white space with the word after it. No token crosses the start
of a chunk, so chunks can be encoded, counted and remembered one by one.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property

import regex

# The code points with Unicode's White_Space property.
WHITE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# The split pattern that byte-level BPE vocabularies of this kind are published with.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
# A pair of symbols as one integer: left * PAIR + right.
PAIR = 1 << 20


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in such files: printable bytes as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks and token bytes; small and fixed in size, so it travels to the tasks with the function."""

    byte_ids: list[int]
    ranks: dict[int, int]
    merged: list[int]
    tokens: list[bytes]
    special: dict[str, int]

    @cached_property
    def special_pattern(self) -> re.Pattern | None:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def sections(self, text: str) -> list[str]:
        """The text cut at special tokens, which are sections of their own."""
        return [s for s in self.special_pattern.split(text) if s] if self.special else [text]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    ids, as_byte = spec["model"]["vocab"], printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(as_byte[c] for c in token) if all(c in as_byte for c in token) else token.encode()
    for token, i in special.items():
        tokens[i] = token.encode()
    byte_ids = [0] * 256
    for c, b in as_byte.items():
        byte_ids[b] = ids[c]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return Vocabulary(
        byte_ids=byte_ids,
        ranks={ids[a] * PAIR + ids[b]: rank for rank, (a, b) in enumerate(pairs)},
        merged=[ids[a + b] for a, b in pairs],
        tokens=tokens,
        special=special,
    )
