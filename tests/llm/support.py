"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelflow.sources.storage import create_local_dataframe
from tests.support import data_folder

_SYLLABLES = "an be co da el fi go hu in jo ka lu me no or pa qui re su ti".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÉCOLE école x 😀 y",
    "a\x00b c d",
)


def prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential `doc_id` values from 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate columns."""
    return df.withColumns({name: lit("mine") for name in names})


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()
