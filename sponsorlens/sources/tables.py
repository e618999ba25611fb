"""Access to a job's source tables."""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from sponsorlens.schema import INPUT_TABLES, LOADED_METRICS, METRICS
from sponsorlens.sources.files import SharedPath
from sponsorlens.sources.metric_store import holds_loaded_metrics
from sponsorlens.sources.warehouse import Warehouse

# One folder, or several in order of precedence.
Source = str | Sequence[str]


class InputFolder(Mapping[str, DataFrame]):
    """A folder with a `<table>.parquet` file or folder per table, read with the declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(name)
            table = INPUT_TABLES[name]
            df = self.spark.read.schema(table.ddl).parquet(*self.folders(name))
            # Partition discovery can add or reorder columns.
            self._opened[name] = (
                df if df.columns == table.columns else df.select(table.columns)
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return (
            name in INPUT_TABLES
            and SharedPath(self.spark, *self.folders(name)).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in INPUT_TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def folders(self, name: str) -> list[str]:
        """Return the table's data paths."""
        return [f"{self.root}/{name}.parquet"]


class SourceTables(ChainMap):
    """Tables from multiple folders. Each table is read from the first folder that contains it.

    If the metrics come from an output that has loaded them, they are also available as `LOADED_METRICS`.
    """

    def __contains__(self, name: object) -> bool:
        return (
            self.has_loaded_metrics()
            if name == LOADED_METRICS
            else super().__contains__(name)
        )

    def __missing__(self, name: str) -> DataFrame:
        if name == LOADED_METRICS and self.has_loaded_metrics():
            return self[METRICS.name]
        raise KeyError(
            f"There is no table {name} in {', '.join(folder.root for folder in self._folders())}"
        )

    def holder(self, name: str) -> Mapping[str, DataFrame] | None:
        """Return the first source that contains the table, or None."""
        return next((tables for tables in self.maps if name in tables), None)

    def comes_from(self, warehouse: Warehouse, name: str) -> bool:
        """Return whether the table is read from the given warehouse."""
        source = self.holder(name)
        return isinstance(source, Warehouse) and _get_root_uri(source) == _get_root_uri(
            warehouse
        )

    def has_loaded_metrics(self) -> bool:
        """Return whether the metrics are marked as validated and deduplicated by key."""
        source = self.holder(METRICS.name)
        return isinstance(source, Warehouse) and holds_loaded_metrics(source)

    def folders(self, name: str) -> list[str]:
        """Return the table's data paths."""
        sources = [folder for folder in self._folders() if name in folder]
        return sources[0].folders(name) if sources else self.__missing__(name)

    def fingerprint(self, names: Iterable[str], excluded_warehouse: Warehouse) -> str:
        """Hash the path, size and modification time of the tables' files, skipping tables from `excluded_warehouse`."""
        folders = [
            folder
            for name in names
            if not self.comes_from(excluded_warehouse, name)
            for folder in self.folders(name)
        ]
        files_df = (
            excluded_warehouse.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folders)
        )
        return str(
            files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def _folders(self) -> list[InputFolder | Warehouse]:
        return [
            tables
            for tables in self.maps
            if isinstance(tables, (InputFolder, Warehouse))
        ]


def _get_root_uri(warehouse: Warehouse) -> str:
    return SharedPath(warehouse.spark, warehouse.root).uri()


def open_tables(spark: SparkSession, source: Source) -> SourceTables:
    """Lazily open the tables in input folders and in other jobs' output folders."""
    roots = source if isinstance(source, (list, tuple)) else [source]
    return SourceTables(
        *[Warehouse(spark, root) or InputFolder(spark, root) for root in roots]
    )
