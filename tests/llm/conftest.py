"""Small invented tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sa", "ve", "dor", "pi", "nul"]


def prose(rnd: random.Random, words: int) -> str:
    """Invented prose; no two draws are alike."""
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd and ordinary texts: empty, blank, copies, near copies, a very long one."""
    rnd = random.Random(5)
    long = [prose(rnd, 150) for _ in range(12)]
    near = long[0].split(" ")
    near[70] = "changed"
    shared = prose(rnd, 90)
    return [None, "", "  \n\t ", "one", "one", "ONE", *long, long[0], long[0].upper(),
            " ".join(near), f"{long[1]} {shared}", f"{shared} {long[2]}", f"é {shared} ü",
            "ab " * 400, prose(rnd, 30_000), "a\n\nb  c d \n", "<|endoftext|> x<|endoftext|>"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(k, text, "a", "b", None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, shingle string, "
                                       "n_chars bigint").repartition(3).cache()
