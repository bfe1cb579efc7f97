"""Synthetic text generators and query plan assertions shared by the corpus operator tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame

from tests.support import get_physical_plan

TEXT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ra", "te", "vo", "pi", "da", "gu", "be"]


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random pseudo-words. Different seeds are very unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(generate_words(word_count, seed))


def assert_no_python(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def assert_no_shuffle(df: DataFrame) -> None:
    assert not re.search(r"\bExchange", get_physical_plan(df))
