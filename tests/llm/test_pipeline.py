import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sponsorlens.llm.jobs import read_table
from sponsorlens.sources.scratch import materialize
from tests.llm.support import words


def write_corpus(folder, docs, question):
    tables = {
        "documents": {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            "lang": pa.nulls(len(docs), pa.string()),
            "n_chars": pa.array([len(text or "") for _, text in docs], pa.int64()),
        },
        "labels": {
            "doc_id": pa.array([], pa.int64()),
            "toxic": pa.array([], pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus with a test case for each stage, and return its path and texts by ID."""
    rng = random.Random(0)
    clean, duplicate, passage, prefix, suffix, question = (
        " ".join(words(rng, 60)) for _ in range(6)
    )
    docs = [
        (1, f" {clean}\n"),
        (1, f" {clean}\n"),
        (2, "what a stupid, worthless 1d10t"),
        (3, duplicate),
        (4, duplicate),
        (5, f"{duplicate} more"),
        (6, f"{prefix}\n{passage}"),
        (7, f"{passage} {suffix}"),
        (8, passage),
        (9, "Asked: " + " ".join(question.split()[20:32])),
        (10, None),
        (11, ""),
        (12, " ".join(words(rng, 5000))),
        (None, "no id"),
    ]
    return write_corpus(tmp_path_factory.mktemp("planted"), docs, question), dict(docs)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, planted):
    source, texts = planted
    conflicting_cols = (
        "score",
        "given",
        "n_words",
        "contaminated",
        "class_id",
        "has_text",
        "ids",
    )
    docs_df = read_table(spark, source, "documents").withColumns(
        {name: lit(name) for name in conflicting_cols}
    )
    dropped_ids, dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, source))
        dropped_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in docs_df.collect()}
        )
        assert docs_df.dtypes == dtypes and docs_df.select(
            *conflicting_cols
        ).distinct().collect() == [conflicting_cols]
    assert dropped_ids == [{2}, {4, 5, None}, {8}, {9}]
    expected = {doc_id: texts[doc_id] for doc_id in (1, 3, 10, 11, 12)}
    expected |= {
        6: texts[6].removesuffix(texts[8]),
        7: texts[7].removeprefix(texts[8] + " "),
    }
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == sorted(
        (doc_id, text, len(text or "")) for doc_id, text in expected.items()
    )
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, source)
        .select("doc_id")
        .distinct()
        .count()
        == 7
    )


def test_run_packs_documents_that_pass_all_stages(spark, planted):
    assert {row.doc_id for row in corpus_pipeline.run(spark, planted[0]).collect()} == {
        1,
        3,
        6,
        7,
        10,
        11,
        12,
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "question")).collect()
        == []
    )
