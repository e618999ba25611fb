from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sponsorlens.llm import arrays, jobs
from sponsorlens.llm.substring_dedup import remove_repeated_passages
from sponsorlens.llm.suffix_tree import maximal_repeats, prefix_groups
from tests.llm.support import assert_matches_sql, create_df, generate_repetitive_corpus


def brute_force_deduplicate(rows, window):
    texts = [
        (doc_id, (text or "").encode().split())
        for doc_id, text in rows
        if doc_id is not None
    ]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for _, words in texts
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in texts:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = frozenset(
            pos for i in starts for pos in range(i, i + window)
        )
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(
            removed_positions
        ), removed_positions, retained_words


def summarise_result(result_df):
    for row in result_df.collect():
        removed_positions = frozenset(
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        )
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, tuple(
            row.text.encode().split()
        )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.text("abc", max_size=45), max_size=5),
    st.integers(1, 5),
    st.integers(1, 30),
)
def test_maximal_repeats_match_brute_force(strings, min_length, group_size):
    counts = Counter(
        text[i:j]
        for text in strings
        for i in range(len(text))
        for j in range(i + 1, len(text) + 1)
    )
    bounds = arrays.sizes_to_bounds([len(text) for text in strings])
    expected = {
        (offset + i, offset + j)
        for offset, text in zip(bounds, strings)
        for i in range(len(text))
        for j in range(i + min_length, len(text) + 1)
        if counts[text[i:j]] > 1
        and (i == 0 or counts[text[i - 1 : j]] == 1)
        and (j == len(text) or counts[text[i : j + 1]] == 1)
    }
    symbols = np.frombuffer("".join(strings).encode(), np.uint8)
    assert (
        set(zip(*maximal_repeats(symbols, bounds, min_length, group_size))) == expected
    )


def test_frequent_prefixes_are_extended_until_groups_fit_size_limit():
    text = np.array([1] * 40 + [2, 1, 3] * 20 + [0], np.uint32)
    groups = list(prefix_groups(text, np.arange(100), group_size=8))
    assert sorted(np.concatenate([group.suffixes for group in groups])) == list(
        range(100)
    )
    assert (
        max(len(group.suffixes) for group in groups)
        <= 8
        < len({group.depth_above for group in groups})
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(35, 2**22), (35, 2**13), (4, 2**15), (1, 2**22)]
)
def test_deduplication_matches_brute_force(spark, window, shard_bytes):
    rows = generate_repetitive_corpus(window)
    result_df = remove_repeated_passages(
        create_df(spark, rows), window, group_suffixes=200, shard_bytes=shard_bytes
    )
    assert Counter(summarise_result(result_df)) == Counter(
        brute_force_deduplicate(rows, window)
    )


def test_shared_passage_is_removed_from_all_documents(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(i, f"a{i % 700} {passage} z{i}") for i in range(1000)]
    assert Counter(
        summarise_result(remove_repeated_passages(create_df(spark, rows)))
    ) == Counter(brute_force_deduplicate(rows, 35))


def test_preserves_whitespace_and_extra_columns_and_overwrites_conflicting_columns(
    spark,
):
    docs_df = create_df(
        spark, [(1, " one\ta b\nc  two\n"), (2, "a b c"), (3, "left\n\nalone ")]
    )
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("N_WORDS", "shard", "others", "a.b")}
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [
        "doc_id",
        "shard",
        "others",
        "a.b",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert [row.text for row in sorted(result_df.collect())] == [
        " one\ttwo\n",
        "",
        "left\n\nalone ",
    ]


def test_extra_columns_of_any_type_pass_through(spark):
    extra_cols = [
        "TIMESTAMP '2024-03-04 05:06:07' AS seen",
        "map('k', array(1.5)) AS tags",
        "NULL AS nothing",
    ]
    docs_df = create_df(spark, [(1, "a")]).selectExpr(
        "int(doc_id)", *extra_cols, "text"
    )
    assert (
        remove_repeated_passages(docs_df).select(docs_df.columns).collect()
        == docs_df.collect()
    )


def test_texts_are_shuffled_once(spark, sample):
    result_df = jobs.deduplicate_passages(spark, sample)
    assert_matches_sql(result_df, "deduplicate_passages", sample)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
