"""Versioned result tables that can be replaced or upserted during concurrent reads.

Every write goes to a new version folder and is committed once its schema file exists::

    ratings/000001-full/       full snapshot
    ratings/000002-changes/    rows upserted or deleted since the previous version

An interrupted write leaves an uncommitted folder that readers ignore, and a rerun writes the next
version. Existing files are never overwritten or deleted.
"""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit
from pyspark.sql.types import StructType

from offerloom.operators.joins import is_broadcastable
from offerloom.operators.ranking import first_row_per_key
from offerloom.runtime import materialise, new_run_path, create_small_df
from offerloom.sources.files import HadoopFiles

SCHEMA_FILE = "_schema.json"
MAX_CHANGE_SETS = 100

# Standard CSV options that preserve quotes, backslashes, line breaks and surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_VERSION_PATTERN = re.compile(r"(\d+)-(full|changes)")


def write_files(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new folder, failing if it already exists."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    options = {**CSV_OPTIONS, **_CSV_TIMESTAMP_OPTIONS} if file_format == "csv" else {}
    df.write.save(
        folder, file_format, "errorifexists", list(partition_by) or None, **options
    )


class StoredTable:
    """A versioned, merge-on-read table. Upserts require non-null ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.file_format = file_format
        self.partition_by = partition_by
        self._files = HadoopFiles(spark)

    def exists(self) -> bool:
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Return the latest full snapshot with all later change sets applied."""
        folders = self.current_folders()
        if not folders:
            raise FileNotFoundError(f"No table is stored at {self.folder}")
        snapshot_df = self._load(folders[0])
        change_sets = folders[1:]
        if not change_sets:
            return snapshot_df
        changes_df = self._load(*change_sets)
        keys = self._description(folders[-1])["keys"]
        latest_df = (
            first_row_per_key(changes_df, keys, [desc("_order")])
            if len(change_sets) > 1
            else changes_df
        )
        changed_keys = changes_df.select(keys)
        return (
            snapshot_df.join(
                (
                    broadcast(changed_keys)
                    if is_broadcastable(changed_keys)
                    else changed_keys
                ),
                keys,
                "left_anti",
            )
            .select(snapshot_df.columns)
            .unionByName(latest_df.filter(~col("_removed")).select(snapshot_df.columns))
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored data."""
        return self._load(self._commit(df, "full", self.partition_by))

    def start_with(self, df: DataFrame) -> None:
        """Initialise the table with ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)

    def upsert(self, rows: DataFrame, removed: Column | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, and delete those matching ``removed``.

        The operation is idempotent. Only the given rows are written, so the cost does not depend
        on the table's size. Change sets are compacted once there are ``MAX_CHANGE_SETS`` of them.
        """
        removed = lit(False) if removed is None else removed
        n_folders = len(self.current_folders())
        if n_folders == 0:
            self._commit(rows.filter(~removed), "full", self.partition_by)
            return
        self._commit(
            rows.withColumns({"_removed": removed, "_order": lit(n_folders)}), "changes"
        )
        if n_folders >= MAX_CHANGE_SETS:
            self.replace(self.read())

    def current_folders(self) -> list[str]:
        """Return the active version folders, oldest first. Earlier ones can be cleaned up."""
        folders = []
        for _, kind, folder in reversed(self._versions()):
            if self._files.exists(f"{folder}/{SCHEMA_FILE}"):
                folders.insert(0, folder)
                if kind == "full":
                    return folders
        return []

    def _versions(self) -> list[tuple[int, str, str]]:
        matches = map(_VERSION_PATTERN.fullmatch, self._files.names_in(self.folder))
        return sorted((int(m[1]), m[2], f"{self.folder}/{m[0]}") for m in matches if m)

    def _commit(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> str:
        next_version = 1 + max(
            (version for version, _, _ in self._versions()), default=0
        )
        folder = f"{self.folder}/{next_version:06d}-{kind}"
        write_files(df, folder, self.file_format, partition_by)
        metadata = {
            "format": self.file_format,
            "keys": self.keys,
            "schema": df.schema.jsonValue(),
        }
        self._files.create_text(f"{folder}/{SCHEMA_FILE}", json.dumps(metadata))
        return folder

    def _description(self, folder: str) -> dict:
        return json.loads(self._files.read_text(f"{folder}/{SCHEMA_FILE}"))

    def _load(self, *folders: str) -> DataFrame:
        metadata = self._description(folders[-1])
        schema = StructType.fromJson(metadata["schema"])
        options = CSV_OPTIONS if metadata["format"] == "csv" else {}
        rows = self.spark.read.load(
            list(folders), metadata["format"], schema, **options
        )
        return rows if rows.columns == schema.names else rows.select(schema.names)


class Store:
    """A folder of stored tables. Defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_run_path(spark)

    def exists(self) -> bool:
        return HadoopFiles(self.spark).exists(self.folder)

    def inside(self, name: str) -> "Store":
        """Return a store rooted at the subfolder ``name``."""
        return Store(self.spark, f"{self.folder}/{name}")

    def table(self, name: str, keys: Sequence[str] = (), **options) -> StoredTable:
        """Return the table ``name``. ``options`` may set ``file_format`` and ``partition_by``."""
        return StoredTable(self.spark, f"{self.folder}/{name}", keys, **options)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Replace the table ``name`` with ``df`` and return the stored data."""
        return self.table(name, **options).replace(df)

    def export(self, name: str, df: DataFrame, file_format: str) -> DataFrame:
        """Replace a CSV or JSON report. Returns the typed rows, as text formats lose some types."""
        rows = materialise(df)
        self.write(name, rows, file_format=file_format)
        return rows

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> DataFrame:
        """Replace the table ``name`` with a small collection of in-memory rows."""
        return self.write(name, create_small_df(self.spark, rows, schema))
