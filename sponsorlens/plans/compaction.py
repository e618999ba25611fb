"""Small-file compaction for tables written by streams or repeated appends."""

from collections.abc import Iterable

from sponsorlens.sources.files import SharedPath
from sponsorlens.sources.kpi_store import KPI_TABLE, read_stored_kpi, write_kpi
from sponsorlens.sources.warehouse import Warehouse

# Streams compact a table's most recent writes when its folder count exceeds this limit.
MAX_WRITE_FOLDERS = 8


def compact_tables(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Rewrite each table as one folder of evenly sized files, dropping deleted rows.

    Stop any stream that writes to the warehouse first. The next KPI refresh after compacting
    the metrics or the KPI table is a full rebuild.
    """
    with warehouse.release() as release:
        for name in table_names:
            if name == KPI_TABLE:
                write_kpi(
                    release,
                    read_stored_kpi(warehouse).hint("rebalance", "campaign_goal"),
                )
            else:
                release.fold(name, warehouse.writes(name))


def compact_small_writes(warehouse: Warehouse) -> None:
    """Compact the most recent writes of each non-KPI table with more than `MAX_WRITE_FOLDERS` folders.

    An older write is included only once the newer ones total at least half its size. This limits
    write amplification: large historical writes are skipped and each row is rewritten only a few times.
    """
    for name in warehouse.data_sets():
        writes = warehouse.writes(name)
        if len(writes) <= MAX_WRITE_FOLDERS or name == KPI_TABLE:
            continue
        sizes = [
            SharedPath(warehouse.spark, folder).size()
            for folder in warehouse.folders(name)
        ]
        start_index = len(writes) - 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        with warehouse.release() as release:
            release.fold(name, writes[start_index:])
