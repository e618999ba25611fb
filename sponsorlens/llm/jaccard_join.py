"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Exact duplicates are collapsed into one representative, which carries the number of copies.
2. Representatives that match on a band of their MinHash signatures are candidates. Each LSH bucket
   is identified by its smallest document id, its *leader*, and buckets with the same leader form
   a neighbourhood. Each text is therefore shuffled once per leader instead of once per band.
3. In a large neighbourhood, each text is first compared with the leader only. Jaccard distance
   obeys the triangle inequality, so texts within half the allowed distance form a clique (a
   *circle*), whose members are all linked and need no pairwise comparison.
4. Each neighbourhood is then split into blocks, and each pair of blocks is a *tile* for one task.
   A pair is assigned to its first matching band, so it is evaluated only once. Clustering needs
   only link counts and a spanning forest from each tile, not the pairs themselves.

Each comparison checks the signatures incrementally and prunes the pair as soon as it is very
unlikely to reach the threshold. The remaining pairs are verified by exact Jaccard similarity.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    map_from_entries,
    pmod,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from sponsorlens.llm import arrays, minhash
from sponsorlens.llm.components import component_roots, label_components
from sponsorlens.llm.workers import as_bytes, passthrough_columns, with_text_results
from sponsorlens.operators.frames import get_top_n_per_key, create_literal_df
from sponsorlens.operators.hot_keys import join_key_aggregates
from sponsorlens.sources.scratch import materialize, materialized

_SIGNATURE_SCHEMA = pa.schema({"n_shingles": pa.int64(), "signature": pa.binary()})
_CACHED_TEXT_BYTES = 2**19
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts are linked if the Jaccard similarity of their shingles reaches `threshold`.

    A shingle is `shingle_words` consecutive words, lowercased and split on ASCII whitespace. A shorter
    text is a single shingle; a null or blank text has none and is never linked. `tolerance` is the
    false negative probability allowed for a pair at the threshold, in banding and in each pruning
    step. `block_docs` and `block_shingles` are approximate block size limits and do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 2e-7
    block_docs: int = 512
    block_shingles: int = 2**19

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and hashes per band, using the longest bands that meet the tolerance."""
        for rows_per_band in range(16, 0, -1):
            for num_bands in range(1, minhash.NUM_HASHES // rows_per_band + 1):
                if (1 - self.threshold**rows_per_band) ** num_bands <= self.tolerance:
                    return num_bands, rows_per_band
        raise ValueError("The threshold is too low for this tolerance")


class _VerifiedPairs(NamedTuple):
    """A tile's documents sorted by id, and the verified pairs among them as row indices."""

    doc_ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return one row per `doc_id` with its `class_id` and `n_links`.

    `n_links` is the number of other similar documents, including exact duplicates. A class is a
    connected component of the similarity graph, identified by its smallest id. Rows with a null id
    are dropped, and for duplicate ids the row whose text has the smallest SHA-256 is used. Texts are
    compared in full regardless of length, and other columns are ignored.
    """
    return _compute_classes(
        docs,
        similarity,
        circle_threshold=(1 + similarity.threshold) / 2 + _ROUNDING_TOLERANCE,
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts, and a mapping from each document to its representative.

    A representative is the smallest id with a given text. Pairs of representatives have `doc_a` < `doc_b`
    and `jaccard`; the mapping has `doc_id` and `original`. A group of n near duplicates yields up to
    n^2 / 2 pairs, which `similarity_classes` avoids. Both functions handle null and duplicate ids alike.
    """
    with ExitStack() as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        empty_circles = create_literal_df(
            docs.sparkSession, [], "doc_id long, circle long"
        )
        pairs = join.in_tiles(
            empty_circles, _list_pairs, "doc_a long, doc_b long, jaccard double"
        )
        return materialize(pairs), materialize(
            join.members.select("doc_id", "original")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class of `similarity_classes`, preserving all columns."""
    # Link counts aren't needed here, so a circle can include every document linked to its leader.
    classes = _compute_classes(docs, similarity, circle_threshold=similarity.threshold)
    root_ids = classes.filter("doc_id = class_id").select("doc_id")
    root_docs = docs.select(
        "doc_id", struct(*passthrough_columns(docs)).alias("row")
    ).join(root_ids, "doc_id")
    return get_top_n_per_key(root_docs, ["doc_id"], [_hash_text("row.text")]).select(
        "row.*"
    )


def _hash_text(text_col: str) -> Column:
    return unhex(sha2(coalesce(as_bytes(text_col), lit(b"")), 256))


def _compute_classes(
    docs: DataFrame, similarity: SimilarityConfig, circle_threshold: float
) -> DataFrame:
    """Compute class ids and link counts, treating each circle as a clique."""
    with ExitStack() as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        circles = join.circles(circle_threshold)
        totals = circles.groupBy("circle").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("docs")
        )
        intra_circle = join_key_aggregates(circles, totals, ["circle"]).selectExpr(
            "doc_id AS node", "root", "docs - copies AS links"
        )
        inter_circle = join.in_tiles(
            circles, _summarise_links, "node long, root long, links long"
        )
        summaries = join.stored(inter_circle.unionByName(intra_circle))

        roots = component_roots(
            summaries.filter("node != root").select("node", "root"), scratch
        )
        linked = (
            summaries.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )
        classes = join_key_aggregates(
            join.members,
            linked.withColumnRenamed("node", "original"),
            ["original"],
            "left",
        )
        return materialize(
            classes.select(
                "doc_id",
                coalesce("root", "original").alias("class_id"),
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            )
        )


class _SimilarityJoin:
    """The materialized intermediate tables of one similarity join.

    `members` maps each document to its representative (`original`) and number of `copies`. `candidates`
    holds the representatives that share an LSH bucket, with their `leaders`, `signature` and `text`.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: ExitStack
    ):
        self.similarity = similarity
        self._scratch = scratch
        texts = docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"),
            _hash_text("text").alias("digest"),
            make_valid_utf8("text").alias("text"),
        )
        bands, rows_per_band = similarity.banding()
        size = rows_per_band * minhash.HASH_BYTES
        buckets = [
            xxhash64(lit(band), substring("signature", 1 + band * size, size))
            for band in range(bands)
        ]
        sketches = self._signed(texts).select(
            "doc_id", "digest", "n_shingles", array(*buckets).alias("buckets")
        )
        sketches = self.stored(get_top_n_per_key(sketches, ["doc_id"], ["digest"]))
        self.members = self.stored(_assign_originals(sketches))

        originals = self.members.filter("doc_id = original").join(
            sketches.filter("n_shingles > 0"), "doc_id"
        )
        doc_leaders = _find_bucket_leaders(originals, bands).join(
            originals.select("doc_id", "copies"), "doc_id"
        )
        # Recomputing signatures for the few candidates is cheaper than storing and shuffling every signature.
        with_signatures = self._signed(
            get_top_n_per_key(texts.join(doc_leaders, "doc_id"), ["doc_id"], ["digest"])
        )
        self.candidates = self.stored(with_signatures.drop("digest", "place"))

        weight = greatest(
            "n_shingles", lit(similarity.block_shingles // similarity.block_docs)
        )
        leader = explode(array_distinct("leaders"))
        self._neighbours = self.candidates.select(
            "doc_id", weight.alias("weight"), leader.alias("leader")
        )

    def stored(self, df: DataFrame) -> DataFrame:
        return self._scratch.enter_context(materialized(df))

    def circles(self, threshold: float) -> DataFrame:
        """Return the candidates whose similarity to the leader of a large neighbourhood reaches `threshold`.

        `circle` is the smallest such leader id.
        """
        sizes = self._neighbours.groupBy("leader").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        block_expr = "explode(if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks))))"
        filter_similar = partial(
            _filter_similar_to_leader,
            similarity=replace(self.similarity, threshold=threshold),
        )
        matches = (
            join_key_aggregates(
                self._neighbours, sizes.filter("blocks > 1"), ["leader"]
            )
            .join(
                self.candidates.select("doc_id", "copies", "signature", "text"),
                "doc_id",
            )
            .withColumn("block", expr(block_expr))
            .groupBy("leader", "block")
            .applyInArrow(
                lambda table: filter_similar(table),
                "doc_id long, copies long, leader long",
            )
        )
        return self.stored(
            matches.groupBy("doc_id", "copies").agg(F.min("leader").alias("circle"))
        )

    def in_tiles(
        self,
        circles: DataFrame,
        output_fn: Callable[[_VerifiedPairs], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `output_fn` to each tile's verified pairs, excluding pairs within the same circle."""
        similarity = self.similarity
        return (
            self.candidates.join(self.tiles(circles), "doc_id")
            .select(
                inline("tiles"),
                "doc_id",
                "circle",
                "copies",
                "leaders",
                "signature",
                "text",
            )
            .groupBy("leader", "low", "high")
            .applyInArrow(
                lambda tile: output_fn(_find_tile_pairs(tile, similarity)), schema
            )
        )

    def tiles(self, circles: DataFrame) -> DataFrame:
        """Assign each candidate to its tiles, given as `leader`, the `low` and `high` blocks, and its `own` block.

        A neighbourhood's largest circle gets dedicated inner blocks, which are paired only with the outer blocks.
        """
        neighbours = self._neighbours.join(
            circles.select("doc_id", "circle"), "doc_id", "left"
        )
        largest_circle = F.max(when(isnotnull("circle"), struct("weight", "circle")))
        inner_weight = zeroifnull(largest_circle["weight"])
        sizes = (
            neighbours.groupBy("leader", "circle")
            .agg(count("*").alias("docs"), F.sum("weight").alias("weight"))
            .groupBy("leader")
            .agg(
                F.sum("docs").alias("docs"),
                largest_circle["circle"].alias("inner_circle"),
                self._blocks(inner_weight).alias("inner_blocks"),
                self._blocks(F.sum("weight") - inner_weight).alias("outer_blocks"),
            )
        )
        is_inner = col("circle") == col("inner_circle")
        inner = col("inner_blocks")
        outer = col("outer_blocks")
        id_hash = xxhash64("doc_id")
        own_block = when(is_inner, outer + pmod(id_hash, inner)).otherwise(
            pmod(id_hash, outer)
        )
        tiles_expr = """transform(sequence(0, blocks_met - 1), other ->
            named_struct('leader', leader, 'low', least(own, other), 'high', greatest(own, other), 'own', own))"""
        return (
            join_key_aggregates(
                neighbours, sizes.filter("docs > 1 AND outer_blocks > 0"), ["leader"]
            )
            .withColumns(
                {
                    "own": own_block,
                    "blocks_met": when(is_inner, outer).otherwise(outer + inner),
                }
            )
            .groupBy("doc_id")
            .agg(
                coalesce(F.max("circle"), "doc_id").alias("circle"),
                flatten(collect_list(expr(tiles_expr))).alias("tiles"),
            )
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.similarity.block_shingles)

    def _signed(self, df: DataFrame) -> DataFrame:
        compute_signatures = partial(
            minhash.signatures, width=self.similarity.shingle_words
        )
        return with_text_results(
            df, "text", compute_signatures, _SIGNATURE_SCHEMA, _CACHED_TEXT_BYTES
        )


def _assign_originals(sketches: DataFrame) -> DataFrame:
    """Map exact duplicates to their smallest id. Texts without shingles get unique keys, as they aren't duplicates."""
    keyed = sketches.selectExpr(
        "doc_id", "digest", "if(n_shingles > 0, 0, doc_id) AS apart"
    )
    groups = keyed.groupBy("digest", "apart").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    return join_key_aggregates(keyed, groups, ["digest", "apart"]).select(
        "doc_id", "original", "copies"
    )


def _find_bucket_leaders(originals: DataFrame, bands: int) -> DataFrame:
    """Return the bucket leader in every band for each document that shares at least one bucket."""
    entries = originals.select("doc_id", posexplode("buckets").alias("band", "bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return (
        join_key_aggregates(entries, bucket_stats.filter("size > 1"), ["bucket"])
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list(struct("band", "leader"))).alias("led"))
        .selectExpr(
            "doc_id",
            f"transform(sequence(0, {bands - 1}), band -> coalesce(led[band], doc_id)) AS leaders",
        )
    )


def _verify_pairs(
    table: pa.Table, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that pass pruning and reach the threshold, with their exact Jaccard similarity."""
    signature_matrix = (
        arrays.flatten_bytes(table["signature"])[0].view("<u2").reshape(len(table), -1)
    )
    left, right = minhash.prune_candidates(
        signature_matrix, left, right, similarity.threshold, similarity.tolerance
    )
    jaccard = minhash.exact_jaccard(
        table["text"], left, right, similarity.shingle_words
    )
    is_similar = jaccard >= similarity.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _filter_similar_to_leader(
    block: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    is_leader = block["doc_id"].to_numpy() == block["leader"].to_numpy()
    other_rows = np.flatnonzero(~is_leader)
    _, similar_rows, _ = _verify_pairs(
        block, np.full(len(other_rows), is_leader.argmax()), other_rows, similarity
    )
    return block.select(["doc_id", "copies", "leader"]).take(
        np.append(similar_rows, is_leader.argmax())
    )


def _find_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> _VerifiedPairs:
    tile = tile.sort_by("doc_id")
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    low_rows, high_rows = (
        np.flatnonzero(tile["own"].to_numpy() == block) for block in (low, high)
    )
    circles = tile["circle"].to_numpy()

    first_band = (leaders[low_rows, None] == leaders[None, high_rows]).argmax(axis=2)
    is_candidate = (leaders[low_rows[:, None], first_band] == leader) & (
        leaders[high_rows, first_band] == leader
    )
    is_candidate &= circles[low_rows, None] != circles[high_rows]
    low_idx, high_idx = np.nonzero(
        np.triu(is_candidate) if low == high else is_candidate
    )
    links = _verify_pairs(tile, low_rows[low_idx], high_rows[high_idx], similarity)
    return _VerifiedPairs(tile["doc_id"].to_numpy(), tile["copies"].to_numpy(), *links)


def _summarise_links(links: _VerifiedPairs) -> pa.Table:
    """Return each linked document's component root (smallest id) and link count within the tile."""
    counts = np.zeros(len(links.doc_ids), np.int64)
    np.add.at(counts, links.left, links.copies[links.right])
    np.add.at(counts, links.right, links.copies[links.left])
    roots = links.doc_ids[label_components(len(counts), links.left, links.right)]
    return pa.table({"node": links.doc_ids, "root": roots, "links": counts}).filter(
        counts > 0
    )


def _list_pairs(links: _VerifiedPairs) -> pa.Table:
    endpoints = links.doc_ids[links.left], links.doc_ids[links.right]
    return pa.table(
        {
            "doc_a": np.minimum(*endpoints),
            "doc_b": np.maximum(*endpoints),
            "jaccard": links.jaccard,
        }
    )
