"""A Parquet warehouse with atomic multi-table commits.

Spark cannot overwrite a Parquet table that it is reading, or replace two tables atomically. Every
write therefore goes to a new folder, and a versioned manifest under ``commits`` lists the folders
of each table. Readers use the latest manifest and never see partial output. Nothing is overwritten
or deleted. Concurrent writers must share one ``Warehouse`` instance and write to different
tables.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import count
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillhouse import schemas
from tillhouse.operators import merge
from tillhouse.session import configure_session, run_concurrently
from tillhouse.sources.catalog import publish_views
from tillhouse.sources.files import Folder

# Compaction thresholds: each folder slows reads, and each change set slows them much more.
MAX_CHANGE_SETS = 16
MAX_FOLDERS = 512

_NAMESPACE_KEY_PREFIX = "shown_in."


@dataclass
class StoredTable:
    """Table metadata: the layout, base data folders and unmerged change set folders.

    A change replaces the row with the same ``key``, or all matching rows if the key is not unique.
    ``version`` identifies the last commit that wrote to the table. Compaction sorts rows by
    ``sorted_by`` to enable data skipping for filters on that column.
    """

    schema: str
    key: str | None = None
    unique_key: bool = True
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    version: int = 0
    sorted_by: str | None = None

    @property
    def is_due_for_compaction(self) -> bool:
        return len(self.changes) > MAX_CHANGE_SETS or len(self.folders) > MAX_FOLDERS


@dataclass
class Edits:
    """The table writes in one commit, each given as a DataFrame or an already written folder.

    ``progress`` updates job bookmarks, and ``log`` appends entries to the warehouse log.
    """

    replace: dict[str, DataFrame | str] = field(default_factory=dict)
    append: dict[str, DataFrame | str | list[str]] = field(default_factory=dict)
    merge: dict[str, DataFrame | str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    log: list[dict] = field(default_factory=list)


class Warehouse:
    """The tables under ``root`` as of the latest commit that this instance has read or written.

    ``progress`` holds job bookmarks. They are committed with the data, so a restarted job knows
    exactly where to resume. ``listeners`` are called whenever the tables may have changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the location of the target warehouse is missing")
        self.spark = configure_session(spark)
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.listeners: list[Callable[[], None]] = []
        self._commits = Folder(spark, f"{root}/commits")
        self._committing = RLock()
        self.refresh()

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, tables: Mapping[str, StoredTable]
    ) -> "Warehouse":
        """Create a warehouse. Raise ``FileExistsError`` if one already exists at ``root``."""
        _publish_commit(
            Folder(spark, f"{root}/commits"), 0, tables, progress={}, log=[]
        )
        return cls(spark, root)

    def refresh(self) -> None:
        """Load the latest commit. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_filename(version))

        upper_bound = next(filter(is_missing, (2**exponent for exponent in count())))
        version = bisect_left(range(upper_bound), True, key=is_missing) - 1
        if version < 0:
            raise FileNotFoundError(f"there is no warehouse at {self.root}")
        manifest = json.loads(self._commits.read_text(_commit_filename(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        self._move_to(version, tables, manifest["progress"])

    def _move_to(
        self, version: int, tables: dict[str, StoredTable], progress: dict[str, int]
    ) -> None:
        self.version, self.tables, self.progress = version, tables, progress
        for listener in self.listeners:
            listener()

    def declare(self, name: str, table: StoredTable) -> None:
        """Register a table if it does not exist. It is persisted by the next commit."""
        with self._committing:
            self.tables.setdefault(name, deepcopy(table))

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        table = self.tables[name]
        base_df = self.scan(table.schema, *table.folders)
        if not table.changes:
            return base_df
        changes = self.scan(
            f"{table.schema}, {merge.CHANGE_METADATA_SCHEMA}", *table.changes
        )
        apply_changes = merge.upsert if table.unique_key else merge.replace_groups
        return apply_changes(base_df, changes, table.key)

    def scan(self, schema: str, *folders: str) -> DataFrame:
        """Read zero or more Parquet folders, whether or not they are committed."""
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS {_array_of(schema)})) LIMIT 0"
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Stage ``df`` in a new folder, which is invisible to readers until it is committed."""
        folder = f"{self.root}/{name}/{self.version + 1:08d}-{uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def commit(self, edits: Edits) -> None:
        """Stage any unwritten DataFrames, then atomically commit all edits and bookmarks."""
        folders = self._folders_of(edits)
        with self._committing:
            tables = deepcopy(self.tables)
            for name in edits.replace:
                tables[name].folders, tables[name].changes = [
                    folders["replace", name]
                ], []
            for name in edits.append:
                appended = folders["append", name]
                tables[name].folders += (
                    [appended] if isinstance(appended, str) else appended
                )
            for name in edits.merge:
                tables[name].changes.append(folders["merge", name])
            for _, name in folders:
                tables[name].version = self.version + 1
            progress = self.progress | edits.progress
            _publish_commit(
                self._commits, self.version + 1, tables, progress, edits.log
            )
            self._move_to(self.version + 1, tables, progress)
            if any(name in schemas.SHOP_TABLES for _, name in folders):
                for key in (
                    key for key in progress if key.startswith(_NAMESPACE_KEY_PREFIX)
                ):
                    publish_views(
                        self.spark, key.removeprefix(_NAMESPACE_KEY_PREFIX), tables
                    )

    def show_in(self, namespace: str) -> None:
        """Publish the shop tables to a catalog namespace, kept in sync with every job's commits."""
        with self._committing:
            publish_views(self.spark, namespace, self.tables)
            if _NAMESPACE_KEY_PREFIX + namespace not in self.progress:
                self.commit(
                    Edits(progress={_NAMESPACE_KEY_PREFIX + namespace: self.version})
                )

    def _folders_of(self, edits: Edits) -> dict[tuple[str, str], str]:
        sources = {
            (mode, name): source
            for mode in ("replace", "append", "merge")
            for name, source in getattr(edits, mode).items()
        }
        writes = {
            (mode, name): partial(self.write, name, source)
            for (mode, name), source in sources.items()
            if isinstance(source, DataFrame)
        }
        return sources | run_concurrently(self.spark, writes)

    def compact(self, names: Iterable[str]) -> None:
        """Rewrite each named table as one folder in this warehouse, unless already compact."""
        to_compact = {
            name: self._in_order(name) for name in names if not self._is_compact(name)
        }
        if to_compact:
            self.commit(Edits(replace=to_compact))

    def _in_order(self, name: str) -> DataFrame:
        df = self.read(name)
        sort_column = self.tables[name].sorted_by
        return df.orderBy(sort_column) if sort_column else df

    def _is_compact(self, name: str) -> bool:
        table = self.tables[name]
        is_managed = all(folder.startswith(f"{self.root}/") for folder in table.folders)
        return is_managed and len(table.folders) <= 1 and not table.changes

    def compact_when_due(self, names: Iterable[str]) -> None:
        """Compact the named tables that exceed the change set or folder threshold."""
        self.compact(name for name in names if self.tables[name].is_due_for_compaction)

    def unused_folders(self) -> list[str]:
        """List folders that no table references: superseded, orphaned or not yet committed.

        They are safe to delete when no job is running and no reader has an older version open.
        """
        used = [
            path
            for table in self.tables.values()
            for path in table.folders + table.changes
        ]
        written = self._folder.subfolders("*/[0-9]*-*")
        return [
            folder
            for folder in written
            if not any(path.startswith(folder) for path in used)
        ]

    def log(self, entry_schema: str) -> DataFrame:
        """Return the log entries from all commits."""
        commits = self.spark.read.schema(f"log {_array_of(entry_schema)}").json(
            self._commits.path
        )
        return commits.select(inline("log"))


def init_shop_tables(spark: SparkSession, **seed_paths: str) -> dict[str, StoredTable]:
    """Define the four shop tables for a new warehouse, optionally seeded from Parquet paths.

    Seed files are read in place and never modified. A seeded carts table keeps the customer
    column name used in its files.
    """
    tables = {
        "products": StoredTable(schemas.PRODUCTS, key="id"),
        "customers": StoredTable(schemas.CUSTOMERS, key="id"),
        "carts": StoredTable(schemas.CARTS, key="id"),
        "cart_items": StoredTable(schemas.CART_ITEMS, key="cart_id", unique_key=False),
    }
    for name, path in seed_paths.items():
        tables[name].folders.append(path)
    if "carts" in seed_paths:
        customer_column = schemas.get_customer_column(
            spark.read.parquet(seed_paths["carts"]).columns
        )
        tables["carts"].schema = schemas.CARTS.replace("customer_id", customer_column)
    return tables


def _array_of(schema: str) -> str:
    return f"ARRAY<STRUCT<{schema}>>"


def _commit_filename(version: int) -> str:
    return f"{version:08d}.json"


def _publish_commit(
    commits: Folder,
    version: int,
    tables: Mapping[str, StoredTable],
    progress: Mapping[str, int],
    log: Sequence[dict],
) -> None:
    table_metadata = {name: asdict(table) for name, table in tables.items()}
    manifest = {"tables": table_metadata, "progress": progress, "log": log}
    commits.publish_text(_commit_filename(version), json.dumps(manifest))
