"""Invented prose for the tests of the text operators."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeiorstu", k=chance.randint(2, 9))) for _ in range(n))
