"""Small test corpora. All words, insults and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = "ka lo mi ren tu va zé no pi sha gor bü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünïcödé İ ǅ 東京タワー 🙂🙂 e\u0301 no\u00a0break\u2003wide \x00 \x1c\x85",
    "it's  they'll\n\n\n  don't 12345 3.14 <|endoftext|>   ",
]


def words(length: int, seed: object) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)]


def random_text(length: int, seed: object) -> str:
    return " ".join(words(length, seed))


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build one document per text, with IDs from 0, coalesced to three partitions."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal ones, plus one with a dotted name."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
