"""Small synthetic corpora and shared helpers for the corpus tests."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from fieldobs.llm.workers import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "1234 5678",
    "Mixed CASE, punctuation!? And it's John's 3rd.\n\n  Indented\tline\r\n",
    "naïve Straße İstanbul ǅ é  no-break em　wide\u0085next line",
    "日本語の文には空白がない。中文也没有。",
    "emoji 👩‍👩‍👧 and 𝔤𝔬𝔱𝔥𝔦𝔠 \x00 nul \x1c\x1f ﻿ mark",
    "x",
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values into a list ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def random_words(
    rng: Random, count: int, syllables: str = "ka lo mi ne su ra ti vo pe du"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_texts(
    seed: int, parts: Sequence[str], count: int, longest: int = 30
) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(count)
    ]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
