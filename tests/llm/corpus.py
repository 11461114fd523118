"""Small corpora. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words joined here",
    "ÀÉ ß İ 😀 中文 \x00 end",
    "\n\na\n\n",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
_FUNCTION_WORDS = "the of and to in is that for".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a line of ``n_words`` random words. Lines from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if position % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for position in range(n_words)
    )


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows plus the space-separated ``conflicting_columns``."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", *rows), conflicting_columns
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in column_names.split()]
    ).repartition(3)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plan)
