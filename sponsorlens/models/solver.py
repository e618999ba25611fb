"""Solve large sparse symmetric linear systems over the creator collaboration graph.

Most nodes are creators, and no link connects two creators. Their unknowns are therefore eliminated
(a Schur complement), and conjugate gradient solves for the rest in half as many iterations. The
Chronopoulos-Gear variant is used, which computes all inner products in one pass per iteration.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import permutations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    split,
    struct,
)

from sponsorlens.operators.hot_keys import HOT_KEY_SHARE_THRESHOLD, salted_join
from sponsorlens.sources.scratch import materialize, materialized

CREATOR = "creator"

# A node with more links than this has them split across several tasks.
LINKS_PER_SLICE = 1_000
LINKS_PER_PARTITION = 20_000

MAX_ITERATIONS = 500


def build_node_name(kind: str, member_column: str) -> Column:
    """Build a node name such as 'brand:7', prefixed to avoid collisions between kinds."""
    return concat_ws(":", lit(kind), member_column)


def split_node_name() -> tuple[Column, Column]:
    """Split the `node` column into its kind and member."""
    parts = split("node", ":", 2)
    return parts[0], parts[1]


def explode_node_pairs(*nodes: Column) -> Column:
    """Explode a row's nodes into one (`source`, `target`) row per pair, in both directions."""
    pairs = [
        struct(source.alias("source"), target.alias("target"))
        for source, target in permutations(nodes, 2)
    ]
    return inline(array(*pairs))


def solve_linear_system(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes with a `solution` column x that satisfies

        diagonal[node] * x[node] + sum(coupling * x[source] for links to node) = constant[node]

    `nodes` has `node`, `diagonal`, `constant`, the absolute `tolerance` for its residual,
    and its approximate number of `links`. `links` has `source`, `target` and `coupling`, in both
    directions. The system must be positive definite.
    """
    metadata_columns = {
        "id": monotonically_increasing_id(),
        "slices": ceil(col("links") / LINKS_PER_SLICE),
        "is_creator": split_node_name()[0] == CREATOR,
    }
    indexed_nodes = materialize(nodes.withColumns(metadata_columns))
    creators = indexed_nodes.filter("is_creator")
    non_creators = indexed_nodes.filter("NOT is_creator")
    hubs = [
        row.node
        for row in indexed_nodes.filter("slices > 1")
        .orderBy(desc("links"))
        .take(round(1 / HOT_KEY_SHARE_THRESHOLD))
    ]
    with (
        _build_matrix(
            links, non_creators, creators, "-coupling / diagonal", hubs
        ) as creator_matrix,
        _build_matrix(
            links, indexed_nodes, non_creators, "double(coupling)", hubs
        ) as non_creator_matrix,
    ):

        def apply_coupling(vector: DataFrame) -> DataFrame:
            return _multiply_matrix_vector(
                non_creator_matrix,
                vector.unionByName(_multiply_matrix_vector(creator_matrix, vector)),
            )

        creator_contributions = _multiply_matrix_vector(
            non_creator_matrix, _build_vector(creators, "constant / diagonal")
        )
        reduced_system = _join_vector_values(
            non_creators, creator_contributions
        ).selectExpr(
            "id", "slices", "diagonal", "tolerance", "constant - value AS residual"
        )
        reduced_solution = _solve_conjugate_gradient(reduced_system, apply_coupling)
        creator_corrections = _join_vector_values(
            creators, _multiply_matrix_vector(creator_matrix, reduced_solution)
        )
        solution = reduced_solution.unionByName(
            _build_vector(creator_corrections, "constant / diagonal + value")
        )
        return materialize(
            _join_vector_values(indexed_nodes, solution).selectExpr(
                *nodes.columns, "value AS solution"
            )
        )


@contextmanager
def _build_matrix(
    links: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    entry: str,
    hubs: list[str],
) -> Iterator[DataFrame]:
    """Yield the links between the given nodes as a cached sparse matrix.

    The matrix is partitioned once for all iterations, with high-degree nodes split into slices.
    """
    max_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    link_count = targets.agg(F.sum("links")).first()[0] or 0
    matrix = (
        _join_node_ids(links, sources, targets, hubs)
        .selectExpr(
            "sender",
            "pmod(hash(id), sender_slices) AS slice",
            "id",
            "slices",
            f"{entry} AS entry",
        )
        .repartition(
            min(max_partitions, 2 + link_count // LINKS_PER_PARTITION),
            "sender",
            "slice",
        )
        .sortWithinPartitions("sender", "slice")
        .persist()
    )
    try:
        yield matrix
    finally:
        matrix.unpersist()


def _join_node_ids(
    links: DataFrame, sources: DataFrame, targets: DataFrame, hubs: list[str]
) -> DataFrame:
    """Add source and target node ids to the links. The largest hubs, such as platforms, are salted."""
    source_ids = sources.selectExpr(
        "node AS source", "id AS sender", "slices AS sender_slices"
    )
    links_with_source = salted_join(
        links, source_ids, "source", spread_by="target", hot_keys=hubs
    )
    return salted_join(
        links_with_source,
        targets.withColumnRenamed("node", "target"),
        "target",
        spread_by="source",
        hot_keys=hubs,
    )


def _build_vector(nodes: DataFrame, value_expr: str) -> DataFrame:
    return nodes.selectExpr("id", "slices", f"{value_expr} AS value")


def _multiply_matrix_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply the matrix by the vector. Only the vector and the partial sums are shuffled."""
    replicated_vector = vector.selectExpr(
        "id AS sender", "explode(sequence(0, slices - 1)) AS slice", "value"
    )
    products = matrix.join(replicated_vector.hint("merge"), ["sender", "slice"])
    return products.groupBy("id").agg(
        expr("max(slices) AS slices"), expr("sum(entry * value) AS value")
    )


def _join_vector_values(nodes: DataFrame, vector: DataFrame) -> DataFrame:
    """Join the vector's values to the nodes.

    An inner join is safe: every node has a link, so it has a value in a matrix-vector product.
    """
    return nodes.join(vector.drop("slices").hint("merge"), "id")


def _solve_conjugate_gradient(
    system: DataFrame, apply_coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve `diagonal * x + apply_coupling(x) = residual` for x with a Jacobi (diagonal) preconditioner."""
    observed_metrics = [
        expr("sum(residual * residual / diagonal) AS norm"),
        expr("sum((residual + value) * residual / diagonal) AS curvature"),
        expr("count_if(abs(residual) > tolerance) AS unsolved"),
    ]
    state = system.withColumns(
        dict.fromkeys(("solution", "direction", "direction_image"), lit(0.0))
    )
    previous_norm, step_size = math.inf, 1.0
    with ExitStack() as cleanup_stack:
        for _ in range(MAX_ITERATIONS):
            observation = Observation()
            state = _join_vector_values(
                state, apply_coupling(_build_vector(state, "residual / diagonal"))
            )
            # Drop the previous iteration's scratch table as soon as this one is written.
            with cleanup_stack.pop_all():
                state = cleanup_stack.enter_context(
                    materialized(state.observe(observation, *observed_metrics))
                )
            stats = observation.get
            if not stats.get("unsolved"):
                return materialize(_build_vector(state, "solution"))
            momentum = stats["norm"] / previous_norm
            step_size = stats["norm"] / (
                stats["curvature"] - momentum * stats["norm"] / step_size
            )
            state, previous_norm = (
                _update_solver_state(state, step_size, momentum),
                stats["norm"],
            )
    raise ArithmeticError(
        f"No solution within the tolerance after {MAX_ITERATIONS} steps"
    )


def _update_solver_state(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    direction = expr("residual / diagonal") + momentum * col("direction")
    direction_image = expr("residual + value") + momentum * col("direction_image")
    updated_columns = {
        "direction": direction,
        "direction_image": direction_image,
        "solution": col("solution") + step_size * direction,
        "residual": col("residual") - step_size * direction_image,
    }
    return state.withColumns(updated_columns).drop("value")
