"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sponsorlens.llm import jobs
from sponsorlens.llm.folding import fold
from sponsorlens.llm.lexicon_training import learn_lexicon
from sponsorlens.llm.toxicity import THRESHOLD, Lexicon, TermMatcher
from tests.llm.support import create_df

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


@pytest.mark.parametrize(
    "text, folded",
    [
        ("You  1D10T!!", " you idiot "),
        ("іdіоt, ＳＣＵＭ; 𝐥𝐨𝐬𝐞𝐫", " idiot scum loser "),
        ("mo\u200bro\u00adn $tup!d tr@sh", " moron stupid trash "),
        ("@name paid 455 in 2015!", " name paid 455 in 2015 "),
        ("Cafe\u0301\nÑu\x00", " café ñu "),
        ("", " "),
    ],
)
def test_fold_normalizes_text(text, folded):
    assert fold(["7", text, "!"]) == [" 7 ", folded, " "]


@pytest.mark.parametrize(
    "text, found",
    [
        ("trash trash, trashy", ["trash", "trash"]),
        ("the trash cans, you trash", ["trash"]),
        ("pond scum and scumbags", ["scum*"]),
        ("SHUT\nup, 1oser; shut upstairs closer", ["shut up", "loser"]),
    ],
)
def test_matcher_handles_words_stems_phrases_and_exceptions(text, found):
    terms = ["trash", "scum*", "shut up", "loser"]
    matches = TermMatcher(terms, ["trash can*", "pond scum"]).match(
        pa.array([text.encode()])
    )
    assert [terms[i] for i in matches.terms] == found


def test_scores_decrease_with_length_and_cover_full_text(spark):
    texts = [
        "you 1d10t",
        "fine " * 500 + "idiot",
        "fine " * 300_000 + "idiot",
        "an idiot-proof plan",
        "",
        None,
    ]
    docs_df = create_df(spark, [(None, text) for text in texts]).withColumn(
        "score", lit("x")
    )
    scores = [row.score for row in Lexicon().score(docs_df).select("score").collect()]
    assert (
        1
        >= scores[0]
        > THRESHOLD
        > scores[1]
        > scores[2]
        > scores[3]
        == scores[4]
        == scores[5]
        > 0
    )
    assert Lexicon().score(create_df(spark, [])).collect() == []


def test_learns_toxic_stem_but_not_co_occurring_words(spark):
    rng = random.Random(0)

    def make_text(*extra_words):
        return " ".join(
            ["".join(rng.choices("bcdfg", k=3)) for _ in range(60)] + list(extra_words)
        )

    duplicate_text = make_text("zorka", "zorku", "bystander")
    toxic_texts = [
        make_text(f"zork{suffix}", f"zork{suffix}m") for suffix in "aeiouyhkmnp"
    ] + [f"{duplicate_text} {i}" for i in range(9)]
    docs = list(enumerate(toxic_texts + [make_text() for _ in range(100)] + [None]))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in docs] + [
        (0, 1),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        create_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA)
    )
    scored_df = lexicon.score(
        create_df(
            spark,
            [
                (1, make_text("z0rkzz", "zorkww")),
                (2, make_text("bystander")),
                (3, "you idiot"),
            ],
        )
    )
    assert [row.score >= THRESHOLD for row in scored_df.collect()] == [
        True,
        False,
        True,
    ]


def test_falls_back_to_base_lexicon_when_a_label_class_is_missing(spark):
    docs_df = create_df(spark, [(1, "text")])
    for labels in ([], [(1, 1)], [(1, 1), (2, 0)]):
        assert (
            learn_lexicon(docs_df, create_df(spark, labels, LABELS_SCHEMA)) == Lexicon()
        )


def test_held_out_precision_and_recall(spark, large_sample):
    labeled_df = jobs.score_toxicity(spark, large_sample).join(
        jobs.read_table(spark, large_sample, "labels"), "doc_id"
    )
    counts_df = labeled_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives / predicted_positives > 0.93
        and true_positives / actual_positives > 0.93
    )
