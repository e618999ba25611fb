import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, octet_length

from sponsorlens.llm import arrays, jobs, language, ppm
from sponsorlens.llm.language import train_language_model
from tests.llm.support import create_df

LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


def extract_ngrams(texts, order):
    return ppm.grams(*arrays.flatten_bytes(pa.array(texts)), order)


def compute_reference_ppm_bits(train_texts, text, order):
    """Compute the code length symbol by symbol using PPM method C with exclusion. Texts are left-padded with `^`."""
    train_texts, text, bits = (
        ["^" * order + doc for doc in train_texts],
        "^" * order + text,
        0,
    )
    for pos in range(order, len(text)):
        excluded = set()
        for depth in range(order, -1, -1):
            context = text[pos - depth : pos]
            ngrams = (
                (doc[n - depth : n], doc[n])
                for doc in train_texts
                for n in range(order, len(doc))
            )
            counts = Counter(
                symbol
                for prefix, symbol in ngrams
                if prefix == context and symbol not in excluded
            )
            if counts:
                bits += math.log2(
                    (counts.total() + len(counts)) / (counts[text[pos]] or len(counts))
                )
            if text[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_ppm(order):
    rng = random.Random(order)
    train_texts = [
        "".join(rng.choices("aaabbc", k=length)) for length in (60, 1, 0, 25)
    ]
    tree = ppm.ContextTree(
        *np.unique(extract_ngrams(train_texts, order), return_counts=True), order
    )
    for text in [train_texts[0], "z", "".join(rng.choices("abcd", k=50))]:
        assert tree.code_lengths(extract_ngrams([text], order)).sum() == pytest.approx(
            compute_reference_ppm_bits(train_texts, text, order)
        )


def test_byte_probabilities_sum_to_one():
    tree = ppm.ContextTree(
        *np.unique(extract_ngrams(["abracadabra"], 2), return_counts=True), 2
    )
    for context in (b"ab", b"za", b"zz"):
        bits = tree.code_lengths(
            extract_ngrams([context + bytes([code]) for code in range(256)], 2)[2::3]
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_slicing_does_not_change_code_lengths(monkeypatch):
    texts = ["abracadabra", "", "cab", "barbara cadabra"]
    tree = ppm.ContextTree(
        *np.unique(extract_ngrams(texts[:1], 3), return_counts=True), 3
    )
    monkeypatch.setattr(language, "SLICE_BYTES", 4)
    [bits] = language.LanguageModel(3, {"x": tree}, {"x": 0}).code_lengths(
        pa.array(texts)
    )
    assert bits == pytest.approx(
        [compute_reference_ppm_bits(texts[:1], text, 3) for text in texts]
    )


def test_identify_handles_edge_cases_and_ties_and_scores_full_text(spark):
    labelled = [
        ("b", "ba ba ba"),
        ("a", "ba ba ba"),
        ("c", "語 ko ko"),
        (None, "zu"),
        ("d", None),
        ("e", ""),
    ]
    model = train_language_model(create_df(spark, labelled, LABELLED_SCHEMA))
    texts = [None, "", "12 ?!", "ba ba", "語", "ba " * 2000 + "ko " * 400_000]
    docs = create_df(spark, [(None, text) for text in texts]).withColumns(
        {"score": lit("x"), "lang": lit("b")}
    )
    actual = model.identify(docs).select("lang_pred", F.round("score", 1)).collect()
    assert actual == [("und", 0.0)] * 3 + [("a", 0.5), ("c", 1.0), ("c", 1.0)]
    assert model.identify(create_df(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert model.identify(create_df(spark, [(1, "text")])).first()[2:] == (
        "und",
        0.0,
        None,
    )


def test_training_bytes_limits_model_size(spark, sample):
    docs = jobs.read_table(spark, sample, "documents").filter(
        octet_length("text") < 3000
    )
    model = train_language_model(docs, training_bytes=40_000)
    assert all(0 < tree.levels[0].totals[0] < 13_000 for tree in model.trees.values())


def test_duplicates_increase_prior_without_shrinking_training_sample(spark):
    distinct = [(lang, f"{lang * 15} {i:04}") for lang in "ab" for i in range(500)]
    model = train_language_model(
        create_df(spark, distinct + distinct[:1] * 19_000, LABELLED_SCHEMA),
        training_bytes=12_000,
    )
    assert {lang: tree.levels[0].totals[0] for lang, tree in model.trees.items()} == {
        "a": 6000,
        "b": 6000,
    }
    assert model.prior_bits["b"] == pytest.approx(math.log2(40))


def test_held_out_accuracy(spark, sample):
    predictions = jobs.identify_languages(spark, sample).join(
        jobs.read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.96
    )
