import random
from collections import Counter
from contextlib import ExitStack
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sponsorlens.llm import arrays, jaccard_join, jobs, minhash
from sponsorlens.llm.components import component_roots, label_components
from sponsorlens.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tests.llm.support import assert_matches_sql, create_df, words


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of near-duplicate documents.

    Includes a dense cluster near the similarity threshold, a chain of overlapping windows,
    exact duplicates, and short and edge-case texts.
    """
    rng = random.Random(5)
    base = words(rng, 150)
    chain = words(rng, 400)
    long = words(rng, 20_000)
    texts = [
        [rng.choice(words(rng, 1)) if rng.random() < 0.012 else word for word in base]
        for _ in range(70)
    ]
    texts += (
        [chain[start : start + 100] for start in range(0, 300, 8)]
        + [base] * 30
        + [long, long[:-500], long[:9000]]
    )
    texts += [chain[:44], chain[:36], chain[:35]]
    texts = [" ".join(text) for text in texts]
    texts += [None, None, "", " ", "Two words", "two\nWORDS", "two", "x " * 9, "x " * 5]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def brute_force_links(rows):
    tokenized = {
        doc_id: text.lower().split() for doc_id, text in rows if text and text.strip()
    }
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in tokenized.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    jaccard = {
        (a, b): size / (len(shingles[a]) + len(shingles[b]) - size)
        for (a, b), size in overlaps.items()
    }
    return {pair: score for pair, score in jaccard.items() if score >= 0.8}


def brute_force_roots(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b in links:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("block_docs", [512, 12])
def test_classes_and_link_counts_match_brute_force(spark, corpus, block_docs):
    links = brute_force_links(corpus)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    expected = [
        (node, root, degrees[node])
        for node, root in brute_force_roots(dict(corpus), links).items()
    ]
    docs = create_df(spark, [*corpus, corpus[0], (None, corpus[0][1])])
    assert sorted(
        similarity_classes(docs, SimilarityConfig(block_docs=block_docs)).collect()
    ) == sorted(expected)


def test_deduplication_with_wide_clusters_matches_brute_force(spark, corpus):
    deduplicated = drop_near_duplicates(
        create_df(spark, corpus), SimilarityConfig(block_docs=6)
    )
    expected = set(brute_force_roots(dict(corpus), brute_force_links(corpus)).values())
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(expected)


def test_large_near_duplicate_cluster_produces_no_tiles(spark):
    page = " ".join(words(random.Random(0), 100))
    docs = create_df(spark, [(i, f"{page} visit{i}") for i in range(3000)])
    config = SimilarityConfig()
    with ExitStack() as stack:
        join = jaccard_join._SimilarityJoin(docs, config, stack)
        assert join.tiles(join.circles(0.9)).isEmpty()
    assert similarity_classes(docs, config).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 2999, 3000)]


def test_similar_pairs_finds_all_links_between_distinct_texts(spark, corpus):
    pairs, membership = similar_pairs(create_df(spark, corpus))
    canonical_ids = {row.original for row in membership.collect()}
    expected = [
        (*pair, score)
        for pair, score in brute_force_links(corpus).items()
        if set(pair) <= canonical_ids
    ]
    assert sorted(pairs.collect()) == sorted(expected) and 0.8 in [
        score for *_, score in expected
    ]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**20 * (1 - grid) ** 12
    assert minhash.probability_above_threshold(0.8, 20, 32) == pytest.approx(
        density[grid > 0.8].sum() / density.sum()
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng = random.Random(1)
    bases = [words(rng, 104) for _ in range(500)]
    texts = pa.array(
        [" ".join(base[:length]) for length in (104, 84, 44) for base in bases]
    )
    signatures = (
        arrays.flatten_bytes(minhash.signatures(texts, 5)[1])[0]
        .view("<u2")
        .reshape(1500, -1)
    )
    agreement = (signatures[:500] == signatures[500:1000]).mean(axis=1)
    assert (agreement.mean(), agreement.std()) == pytest.approx((0.8, 0.025), abs=0.004)
    _, right_indices = minhash.prune_candidates(
        signatures, np.tile(np.arange(500), 2), np.arange(500, 1500), 0.8, 2e-7
    )
    assert right_indices.tolist() == list(range(500, 1000))


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(2).sample(range(120), 120)
    links = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i != 40]
    expected = brute_force_roots(nodes, links)
    assert dict(enumerate(label_components(120, *np.array(links).T))) == expected
    edges = create_df(
        spark,
        [(max(pair), min(pair)) for pair in links],
        pa.schema({"node": "int64", "root": "int64"}),
    )
    with ExitStack() as stack:
        actual = dict(component_roots(edges, stack).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (4, None),
        (5, None),
        (None, "c"),
        (6, "d"),
        (6, "e"),
    ]
    docs = create_df(spark, rows).withColumns(
        {name: lit(0) for name in ("class_id", "row", "digest", "place")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (2, "A  b"),
        (4, None),
        (5, None),
        (6, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(create_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.near_duplicate_classes(spark, sample), "near_duplicate_classes", sample
    )
