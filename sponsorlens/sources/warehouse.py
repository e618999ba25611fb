"""An output folder with atomic multi-table commits.

Overwriting Parquet in place is not atomic, so every write goes to a new folder. A versioned
manifest, committed last with a rename, lists the folders that make up each dataset:

    <root>/<name>/write=<id>/part-*
    <root>/_manifests/0000000007.json

Readers use the latest manifest and never see uncommitted writes. Exports are for tools that can't
read manifests, so a completed export is moved to the fixed path `<root>/<name>`. Nothing is
overwritten or deleted; `unused_folders` lists what a retention policy may remove. Only one job
at a time may write to a warehouse.
"""

import copy
import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from sponsorlens.session import run_concurrently
from sponsorlens.sources.files import SharedPath
from sponsorlens.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Maps each month-partitioned table to its date column. Also applies to a stream's `state/.../<table>`.
MONTH_PARTITIONED_TABLES = {
    "performance_metrics": "metric_date",
    "seen_reports": "received_date",
}

# Exports are staged here, and archived here once superseded.
_EXPORT_STAGING_DIR = "_exports"


class ConcurrentWriteError(RuntimeError):
    """Another job published to the warehouse after this one opened it."""


class Warehouse(Mapping[str, DataFrame]):
    """The published tables under `root`, keyed by name. `root` defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_shared_folder(spark)}/sponsorlens-output-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._manifest = {
            "number": 0,
            "folders": {},
            "exports": {},
            "schemas": {},
            "progress": {},
        }
        self._opened: dict[str, tuple[list[str], DataFrame]] = {}
        if latest_manifest := self._path("_manifests").last_child("*.json"):
            self._manifest |= json.loads(
                self._path(f"_manifests/{latest_manifest}").read_bytes()
            )

    def __getitem__(self, name: str) -> DataFrame:
        return self.rows_of(name, self.writes(name))

    def __contains__(self, name: object) -> bool:
        return name in self._manifest["schemas"]

    def __iter__(self) -> Iterator[str]:
        return (
            name
            for name in self._manifest["schemas"]
            if not name.startswith(get_tombstone_table_name(""))
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    @property
    def release_number(self) -> int:
        """The number of releases published so far."""
        return self._manifest["number"]

    def data_sets(self) -> list[str]:
        """Return the names of all published datasets: tables, exports and models."""
        return sorted(self._manifest["folders"] | self._manifest["exports"])

    def writes(self, name: str) -> list[str]:
        """Return a dataset's write ids, oldest first, or an empty list if the dataset is unknown."""
        return list(self._manifest["folders"].get(name, []))

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain a dataset's files."""
        if name in self._manifest["exports"]:
            return [f"{self.root}/{name}"]
        return [f"{self.root}/{name}/{write_id}" for write_id in self.writes(name)]

    def rows_of(self, name: str, write_ids: Sequence[str]) -> DataFrame:
        """Read the given writes of a table, or partitions of them, excluding tombstoned rows."""
        df = self._read(name, self._manifest["schemas"][name], write_ids)
        if not self.writes(get_tombstone_table_name(name)):
            return df
        tombstones_df = self[get_tombstone_table_name(name)]
        return df.join(tombstones_df, tombstones_df.columns, "left_anti").select(
            df.columns
        )

    def in_months_of(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Read only the month partitions that a batch touches, without listing files in other partitions."""
        months = [
            str(row[0])
            for row in batch_df.select(_get_month_partition(name))
            .dropna()
            .distinct()
            .collect()
        ]
        pattern = f"month={{{','.join(months)}}}"
        partitions = {
            write_id: self._path(f"{name}/{write_id}").children(pattern)
            for write_id in self.writes(name)
        }
        return self.rows_of(
            name,
            [
                f"{write_id}/{month}"
                for write_id in partitions
                for month in partitions[write_id]
            ],
        )

    def unused_folders(self) -> list[str]:
        """List folders of published datasets that were superseded, or orphaned by an interrupted job."""
        writes_by_dataset = self._manifest["folders"] | {
            f"{_EXPORT_STAGING_DIR}/{name}": [] for name in self._manifest["exports"]
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name, active_writes in writes_by_dataset.items()
            for folder in self._path(name).children("write=*")
            if folder not in active_writes
        ]

    def progress(self, step: str) -> object:
        """Return the last committed progress marker of a restartable step, or None."""
        return self._manifest["progress"].get(step)

    def without_stored(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Drop rows whose key already exists in the named table, so that replays are idempotent."""
        return (
            df.join(self[name], list(key_columns), "left_anti").select(df.columns)
            if name in self
            else df
        )

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage writes and commit them together if the block succeeds."""
        manifest = copy.deepcopy(self._manifest)
        manifest["number"] += 1
        yield Release(self, manifest)
        manifest_path = self._path(f"_manifests/{manifest['number']:010}.json")
        new_exports = dict(
            manifest["exports"].items() - self._manifest["exports"].items()
        )
        if not manifest_path.exists():
            for name, write_id in new_exports.items():
                self._show_export(name, write_id)
        if not manifest_path.create_whole(
            json.dumps(manifest, indent=1, sort_keys=True)
        ):
            raise ConcurrentWriteError(
                f"{self.root} changed during the job; run it again"
            )
        previous_folders, self._manifest = self._manifest["folders"], manifest
        changed_datasets = [
            name
            for name, folders in manifest["folders"].items()
            if folders != previous_folders.get(name)
        ]
        log.info(
            "Published %s in %s",
            ", ".join(sorted([*changed_datasets, *new_exports])),
            self.root,
        )

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several tables as one release, and return the rows written to each."""
        with self.release() as release:
            return release.write_all(replace, append)

    def _show_export(self, name: str, write_id: str) -> None:
        """Archive the current export and move the staged one into its place, using two renames."""
        export_path = self._path(name)
        archive_path = self._path(f"{_EXPORT_STAGING_DIR}/{name}/{_new_write_id()}")
        is_path_free = not export_path.exists() or export_path.rename_to(archive_path)
        if not is_path_free or not self._path(
            f"{_EXPORT_STAGING_DIR}/{name}/{write_id}"
        ).rename_to(export_path):
            raise OSError(f"Could not replace {self.root}/{name}")

    def _read(self, name: str, schema: str, write_ids: Sequence[str]) -> DataFrame:
        """Read the given writes. Write folders are immutable, so each table's last file listing is cached."""
        cache_key, df = self._opened.get(name, (None, None))
        if cache_key != [schema, *write_ids]:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{name}"
            )
            df = reader.parquet(
                *[f"{self.root}/{name}/{write_id}" for write_id in write_ids]
            ).drop("write")
            df = df if _get_month_partition(name) is None else df.drop("month")
            self._opened[name] = [schema, *write_ids], df
        return df

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{relative_path}")


class Release:
    """Staged writes, invisible to readers until committed. Each write returns its rows, read back from disk."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.number: int = manifest["number"]
        self._manifest = manifest

    def mark(self, step: str, progress: object) -> None:
        """Record a step's progress as JSON. A marker named `<table>/...` is cleared when that table is replaced."""
        self._manifest["progress"][step] = progress

    def writes(self, name: str) -> list[str]:
        """Return the write ids that will make up a dataset once this release is published."""
        return list(self._manifest["folders"].get(name, []))

    def new_folder(
        self, name: str, append: bool = False, is_export: bool = False
    ) -> str:
        """Register and return a new path whose files will replace, or be appended to, the named dataset."""
        write_id = _new_write_id()
        if is_export:
            self._manifest["exports"][name] = write_id
            return f"{self.warehouse.root}/{_EXPORT_STAGING_DIR}/{name}/{write_id}"
        self._manifest["folders"][name] = (
            [*self.writes(name), write_id] if append else [write_id]
        )
        return f"{self.warehouse.root}/{name}/{write_id}"

    def write(
        self,
        name: str,
        df: DataFrame,
        append: bool = False,
        partition_by: Sequence[str] = (),
        clustered_by_date: bool = False,
    ) -> DataFrame:
        """Replace or append to the named table. An empty append to an existing table adds no folder to the manifest.

        Month-partitioned tables are rebalanced by month to avoid small files, unless `clustered_by_date` is set.
        """
        schema = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        stored_schema = self._manifest["schemas"].get(name)
        if append and stored_schema not in (None, schema):
            raise ValueError(f"Cannot append ({schema}) to {name} ({stored_schema})")
        if _get_month_partition(name) is not None:
            df, partition_by = df.withColumn("month", _get_month_partition(name)), [
                "month"
            ]
            df = df if clustered_by_date else df.hint("rebalance", "month")
        df.write.partitionBy(*partition_by).parquet(self.new_folder(name, append))
        self._manifest["schemas"][name] = schema
        written_df = self.warehouse._read(name, schema, self.writes(name)[-1:])
        if not append:
            self._forget(name)
        elif stored_schema and written_df.isEmpty():
            self._manifest["folders"][name].pop()
        return written_df

    def withdraw(self, name: str, keys_df: DataFrame) -> None:
        """Soft-delete the rows with these keys by appending tombstones, without rewriting the table."""
        if not keys_df.isEmpty():
            self.write(get_tombstone_table_name(name), keys_df, append=True)

    def fold(self, name: str, write_ids: Sequence[str]) -> None:
        """Compact the given published writes of a table into one, dropping their tombstoned rows."""
        warehouse = self.warehouse
        if warehouse.writes(get_tombstone_table_name(name)):
            tombstones_df = warehouse[get_tombstone_table_name(name)]
            unfiltered_df = warehouse._read(
                name, self._manifest["schemas"][name], write_ids
            )
            self._manifest["folders"][get_tombstone_table_name(name)] = []
            self.withdraw(
                name,
                tombstones_df.join(unfiltered_df, tombstones_df.columns, "left_anti"),
            )
        self._manifest["folders"][name] = [
            write_id for write_id in self.writes(name) if write_id not in write_ids
        ]
        live_df = warehouse.rows_of(name, write_ids)
        self.write(
            name,
            (
                live_df.hint("rebalance")
                if _get_month_partition(name) is None
                else live_df
            ),
            append=True,
        )

    def write_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        append = append or {}
        tables = {**(replace or {}), **append}
        return run_concurrently(
            self.spark,
            lambda name: self.write(name, tables[name], name in append),
            tables,
        )

    def _forget(self, name: str) -> None:
        """Clear the tombstones and progress markers of a replaced table."""
        self._manifest["schemas"].pop(get_tombstone_table_name(name), None)
        self._manifest["folders"].get(get_tombstone_table_name(name), []).clear()
        for step in list(self._manifest["progress"]):
            if step.startswith(f"{name}/"):
                del self._manifest["progress"][step]


def get_tombstone_table_name(name: str) -> str:
    """Return the name of the table that tracks the named table's soft-deleted keys."""
    return f"withdrawn/{name}"


def _get_month_partition(name: str) -> Column | None:
    """Return the month partition expression (e.g. 202407), or None if the table isn't partitioned by month."""
    date_column = MONTH_PARTITIONED_TABLES.get(name.rpartition("/")[2])
    if date_column is None or "/" in name and not name.startswith("state/"):
        return None
    return year(date_column) * 100 + F.month(date_column)


def _new_write_id() -> str:
    return f"write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
