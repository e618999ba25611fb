"""Test helpers for building small synthetic corpora and checking results."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sponsorlens.definitions import definition
from tests.support.compare import to_multiset

DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def create_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"{rng.choice('wé語')}{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_repetitive_corpus(seed: int, size: int = 120) -> list[tuple]:
    """Generate documents that share passages of varying length.

    Includes duplicates, repeating text, irregular whitespace and edge-case IDs.
    """
    rng = random.Random(seed)
    passages = [words(rng, length) for length in (3, 9, 12, 34, 35, 36, 60, 400)]
    texts = []
    separators = [" "] * 40 + ["\n", "\t ", "\u00a0"]
    for _ in range(size):
        parts = [
            (
                rng.choice(passages)
                if rng.random() < 0.4
                else words(rng, rng.randrange(50))
            )
            for _ in range(4)
        ]
        texts.append(
            "".join(word + rng.choice(separators) for part in parts for word in part)
        )
    repeated_passage = " ".join(words(rng, 40))
    texts += [
        texts[0],
        texts[1],
        None,
        "",
        " \n",
        "la " * 36,
        "ha ho " * 400,
        "a" * 300,
        "a" * 51,
    ]
    texts += [
        f"{repeated_passage} - {repeated_passage}",
        " ".join(words(rng, 30_000) + passages[-1]),
    ]
    rng.shuffle(texts)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    duplicate_row = (777, " ".join(words(rng, 50)))
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (777, texts[5]),
        (None, texts[6]),
    ]


def assert_matches_sql(result: DataFrame, job_name: str, source: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        expected = connection.sql(definition(job_name))
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())
