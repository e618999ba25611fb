import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sponsorlens.llm import arrays, jobs
from sponsorlens.llm.decontamination import find_contamination
from sponsorlens.llm.word_automaton import WordAutomaton
from tests.llm.support import assert_matches_sql, create_df, words

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PATTERNS = st.lists(st.integers(0, 2), min_size=1, max_size=5)


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(docs, items):
    item_ids_by_ngram = {}
    for item_id, tokens in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        for start in range(max(len(tokens) - 9, 1)):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, tokens in ((doc_id, split(text)) for doc_id, text in docs):
        spans = [
            (a, b)
            for a in range(len(tokens))
            for b in range(a + 1, min(a + 10, len(tokens)) + 1)
        ]
        spans = [(a, b) for a, b in spans if tuple(tokens[a:b]) in item_ids_by_ngram]
        hits = {pos for a, b in spans for pos in range(a, b)}
        ids = {
            str(item_id)
            for a, b in spans
            for item_id in item_ids_by_ngram[tuple(tokens[a:b])] - {None}
        }
        yield doc_id, len(tokens), len(hits), sum(
            pos - 1 not in hits for pos in hits
        ), tuple(sorted(ids)), bool(hits)


@settings(deadline=None, database=None)
@given(st.lists(PATTERNS, max_size=6), st.integers(0, 400), st.integers(0, 99))
def test_automaton_finds_all_occurrences(patterns, size, seed):
    text = np.random.default_rng(seed).integers(-1, 3, size)
    lengths = np.array([len(pattern) for pattern in patterns], int)
    automaton, states = WordAutomaton.build(
        np.array(sum(patterns, []), int), arrays.sizes_to_bounds(lengths)[:-1], lengths
    )
    expected = {
        (start + len(pattern), state)
        for pattern, state in zip(patterns, states)
        for start in range(size)
        if text[start : start + len(pattern)].tolist() == pattern
    }
    assert sorted(zip(*automaton.scan(text))) == sorted(expected)


@pytest.mark.parametrize("automaton_text_bytes", [2**22, 400])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_text_bytes
):
    rng = random.Random(3)
    texts = [words(rng, length) for length in (1, 2, 9, 10, 11, 25, 40, 40)]
    items = [(i * 7, " ".join(text)) for i, text in enumerate(texts)]
    items += [
        items[5],
        (100, items[6][1]),
        (0, "É b"),
        (None, "nameless item"),
        (5, None),
        (6, "?!"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (None, "Nameless, ITEM"),
        (3, "é B É B"),
        (4, texts[1][0]),
        (4, texts[1][1]),
    ]
    for doc_id in range(10, 90):
        excerpts = [
            text[rng.randrange(3) : rng.randrange(30)]
            for text in rng.choices(texts, k=3)
        ]
        parts = [excerpt + words(rng, rng.randrange(2)) for excerpt in excerpts]
        docs.append(
            (
                doc_id,
                rng.choice([" ", ",\n", "_"]).join(sum(parts, [])).replace("w1", "W1"),
            )
        )
    docs += [docs[-1], (99, " ".join(words(rng, 20_000) + texts[-1]))]
    result = find_contamination(
        create_df(spark, docs),
        create_df(spark, items, ITEMS_SCHEMA),
        10,
        automaton_text_bytes,
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            len(row.hit_spans),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_decontaminate(docs, items))


def test_spans_index_original_text_and_conflicting_columns_are_overwritten(spark):
    text = "Früher:  WHAT is,\nthe Answer?? Später"
    docs = create_df(spark, [(1, text)]).withColumns(
        {"n_hit": lit("x"), "item_ids": lit(1), "row": lit(2)}
    )
    [row] = find_contamination(
        docs, create_df(spark, [(8, "What is the answer")], ITEMS_SCHEMA)
    ).collect()
    [span] = row.hit_spans
    assert text.encode()[span.first_byte : span.end_byte] == b"WHAT is,\nthe Answer"
    assert (row.n_hit, row.item_ids, row.row) == (4, ["8"], 2)


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    [row] = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.audit_contamination(spark, sample), "audit_contamination", sample
    )
