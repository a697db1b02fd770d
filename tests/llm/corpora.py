"""Small synthetic corpora and pure-Python reference implementations for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.model.tables import TableSpec
from tests.builders import table

DOCUMENTS = TableSpec(
    "documents",
    {"doc_id": "long", "text": "string", "lang": "string", "source": "string"},
)
PAGES = TableSpec("pages", {"page_id": "long", "url": "string", "html": "string"})
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "long", "embedding": "array<float>"})

# Syllables for three synthetic languages. They share an alphabet, so character unigrams cannot distinguish them.
SYLLABLES = {
    "aa": "ka lo mi ne tu".split(),
    "bb": "ak ol im en ut".split(),
    "cc": "kla mno tie uu nk".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row mark hash record leader bucket node root size copies origin draw budget weight target score kept "
    "host path rule panel vector shard batch rank value features label chunk found odd.name"
).split()


def generate_text(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(words)
    )


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from positional rows, filling omitted trailing columns with null."""
    return table(spark, spec, (dict(zip(spec.columns, row)) for row in rows))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENTS, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_dir: str, spec: TableSpec) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{spec.name}.parquet", columns=list(spec.columns)
    ).to_pydict()
    return list(zip(*columns.values()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, empty and very long texts, duplicate rows, and null or duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\r\n\x0b\x0c", "aa", ""),
    (4, "12 34 !?", "bb", "web"),
    *[(5, generate_text(5), "aa", "web")] * 3,
    (6, generate_text(5).upper(), None, "books"),
    (7, generate_text(7, lang="bb"), "bb", None),
    (7, generate_text(8, lang="bb"), "bb", "books"),
    (None, generate_text(9), "aa", "web"),
    (None, generate_text(7, lang="bb"), "bb", "web"),
    (-(2**63), "É é\u00a0🙂 \x00 \u2581", "aa", "Ärger"),
    (2**63 - 1, generate_text(10, words=150_000), "aa", "books"),
]
