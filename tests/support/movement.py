"""Helpers for measuring shuffle and scan volume from executed plan metrics."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


class PlanOperator(NamedTuple):
    """A physical plan operator with its output columns and row count."""

    name: str
    columns: list[str]
    rows: int


def collect_plan_operators(df: DataFrame) -> list[PlanOperator]:
    """Execute the DataFrame and return the physical plan operators that report a row count."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(_walk_plan(execution.executedPlan()))


def _walk_plan(node) -> Iterator[PlanOperator]:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        row_metric = node.metrics().get(
            "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
        )
        if row_metric.isDefined():
            yield PlanOperator(
                name, list(node.schema().fieldNames()), row_metric.get().value()
            )
        for i in range(node.children().size()):
            yield from _walk_plan(node.children().apply(i))


@contextmanager
def steps_of_writes() -> Iterator[list[PlanOperator]]:
    """Capture the plan operators of every Parquet write in the block, including scratch tables."""
    operators = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        operators.extend(collect_plan_operators(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield operators


def count_shuffled_rows(operators: Iterable[PlanOperator], column: str) -> int:
    """Count the rows written by shuffles that include the given column."""
    return sum(
        op.rows for op in operators if op.name == "Exchange" and column in op.columns
    )


def count_scanned_rows(operators: Iterable[PlanOperator], column: str) -> int:
    """Count the rows read by Parquet scans that include the given column."""
    return sum(
        op.rows
        for op in operators
        if op.name.startswith("Scan parquet") and column in op.columns
    )
