"""Made-up random documents for the tests: no real text."""

from __future__ import annotations

import random
import re

SPACE = re.compile("[\x20\x09-\x0d]+")


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def random_text(rng: random.Random, n: int, vocabulary: int = 2000) -> str:
    return "".join(f"w{rng.randrange(vocabulary)}" + rng.choice("    \n\t") for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    """The text with some words replaced."""
    own = text.split(" ")
    for _ in range(edits):
        own[rng.randrange(len(own))] = f"e{rng.randrange(10**6)}"
    return " ".join(own)
