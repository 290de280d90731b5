"""Texts for the corpus tests, all made up."""

from __future__ import annotations

import random


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeghiklmnoprstu", k=draw.randint(2, 7))) for _ in range(n))


# Null, empty, blank, one word, very long, marks, accents, a repeated row, and special strings inside a text.
ODD = [None, "", " \n\t ", "word", words(1, 30_000), "!!! ... don't __ 12 345 a  b", "Ünïcöde ǅ İ ²½ 日本語 ٣", words(2, 40), words(2, 40), "x<|endoftext|>y \x1c z" + "q" * 3000]


def regular_words(length: int) -> tuple[str, str]:
    """Two words of ``a`` and ``b`` that a polynomial hash modulo a power of two cannot tell apart."""
    word = "a"
    while len(word) < length:
        word += word.translate({97: "b", 98: "a"})
    return word, word.translate({97: "b", 98: "a"})
