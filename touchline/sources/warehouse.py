"""The warehouse: raw tables and marts as Parquet folders under one root.

Every write goes to a new folder, and a small version file then names the
folders that make up the table, one per season and load. A reader takes the
newest version file, so a write counts whole or not at all: a stop at any point
leaves the table as it was, and stored data is never written over. Raw tables
are partitioned by season, so the current-season filters of the marts prune
partitions, and an upsert writes only the seasons in its batch.

A table has one writer at a time; of two that meet, the later one fails. Folders
that no version names any more are left behind when another process wrote them;
Warehouse.unused lists them for whoever clears the storage.

Snapshot rows carry two lineage columns, the fetch time and response id of the
values they hold, which incremental loads compare against.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.session import run_folder

PARTITION = "season"
# Name that Spark gives to the folder of rows without a season.
NO_SEASON = "__HIVE_DEFAULT_PARTITION__"
VERSIONS = "_versions"
# Loads that may share a season before an append writes that season anew.
SEASON_LOADS = 64


def stored_schema(table: str) -> T.StructType:
    """Warehouse schema of a raw table: the raw columns plus the lineage columns."""
    return T.StructType(schemas.RAW_TABLES[table].fields + schemas.LINEAGE.fields)


def _season(folder: str) -> str | None:
    """The season that a folder such as load=ab12/season=2024 holds."""
    value = folder.rpartition(f"/{PARTITION}=")[2]
    return None if value == NO_SEASON else unquote(value)


class Warehouse:
    """Raw tables and marts under `root`, one folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Loads that this object wrote, and those of the version before the current one.
        self._written: set[str] = set()
        self._before: dict[str, set[str]] = {}

    @classmethod
    def new(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A warehouse in a new folder under the shared checkpoint folder."""
        return cls(spark, run_folder(spark, purpose))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _hadoop(self, path: str):
        """A path and its file system."""
        context = self.spark.sparkContext
        found = context._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(context._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        folder, files = self._hadoop(path)
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _version(self, table: str) -> int:
        """Number of the table's newest version; 0 if it was never written to the end."""
        return max((int(name) for name in self._children(f"{self.path(table)}/{VERSIONS}") if name.isdigit()), default=0)

    def _folders(self, table: str) -> list[str]:
        """Folders of the newest version, relative to the table's."""
        version = self._version(table)
        if not version:
            raise FileNotFoundError(f"{self.path(table)} holds no table")
        path, files = self._hadoop(f"{self.path(table)}/{VERSIONS}/{version:012d}")
        stream = files.open(path)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return text.splitlines()

    def exists(self, table: str) -> bool:
        """Whether the table was written to the end; an interrupted first write doesn't count."""
        return self._version(table) > 0

    def _publish(self, table: str, folders: list[str], since: int) -> None:
        """Make folders the table's next version after version `since`."""
        versions = f"{self.path(table)}/{VERSIONS}"
        draft, files = self._hadoop(f"{versions}/draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write("\n".join(folders).encode())
        stream.close()
        final, _ = self._hadoop(f"{versions}/{since + 1:012d}")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.path(table)}")
        self._drop_replaced(table, {folder.split("/")[0] for folder in folders})

    def _drop_replaced(self, table: str, loads: set[str]) -> None:
        """Delete loads of this object that neither this version nor the one before it needs."""
        kept = loads | self._before.get(table, set())
        for load in [name for name in self._written if name.startswith(f"{table}/")]:
            if load.partition("/")[2] not in kept:
                folder, files = self._hadoop(f"{self.root}/{load}")
                files.delete(folder, True)
                self._written.discard(load)
        self._before[table] = loads

    def unused(self, table: str) -> list[str]:
        """Load folders that the newest version doesn't need, such as those of interrupted writes."""
        needed = {folder.split("/")[0] for folder in self._folders(table)}
        found = [name for name in self._children(self.path(table)) if name.startswith("load=")]
        return [f"{self.path(table)}/{name}" for name in found if name not in needed]

    def create_tables(self, seed: dict[str, DataFrame] | None = None) -> None:
        """Create every absent raw table, empty or from a DataFrame of raw rows.

        A seed is an existing export of the raw table, such as the table a
        previous system loaded; its rows carry no lineage.
        """
        for table in schemas.RAW_TABLES:
            if self.exists(table):
                continue
            if any(name.startswith(f"{PARTITION}=") for name in self._children(self.path(table))):
                raise FileExistsError(f"{self.path(table)} holds data that no version names")
            folders = []
            if seed and table in seed:
                lineage = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LINEAGE.fields]
                rows = seed[table].select(*schemas.column_names(schemas.RAW_TABLES[table]), *lineage)
                folders = self._write(table, rows)
            self._publish(table, folders, since=0)

    def _read(self, table: str, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        return reader.parquet(*[f"{self.path(table)}/{folder}" for folder in folders]).select(*schema.fieldNames())

    def read(self, table: str) -> DataFrame:
        """A raw table with its lineage columns, in declared column order."""
        return self._read(table, self._folders(table), stored_schema(table))

    def raw(self, table: str) -> DataFrame:
        """A raw table in its raw columns only."""
        return self.read(table).select(*schemas.column_names(schemas.RAW_TABLES[table]))

    def _new_load(self, table: str) -> str:
        load = f"load={uuid.uuid4().hex}"
        self._written.add(f"{table}/{load}")
        return load

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        """Write rows to a new load and return its season folders."""
        load = self._new_load(table)
        rows = rows.select(*stored_schema(table).fieldNames())
        # REBALANCE lets AQE split a hot season across tasks and merge small ones.
        rows.hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(f"{self.path(table)}/{load}")
        names = self._children(f"{self.path(table)}/{load}")
        return [f"{load}/{name}" for name in names if name.startswith(f"{PARTITION}=")]

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to a raw table."""
        version, stored = self._version(table), self._folders(table)
        added = self._write(table, rows)
        seasons = [_season(folder) for folder in stored]
        crowded = {season for season in map(_season, added) if seasons.count(season) >= SEASON_LOADS}
        if crowded:
            together = [folder for folder in stored + added if _season(folder) in crowded]
            merged = self._write(table, self._read(table, together, stored_schema(table)))
            stored = [folder for folder in stored if folder not in together]
            added = [folder for folder in added if folder not in together] + merged
        self._publish(table, stored + added, since=version)

    def overwrite_seasons(self, table: str, rows: DataFrame, affected: DataFrame | None = None) -> None:
        """Replace the seasons present in rows; other seasons stay untouched.

        affected (season) names seasons that rows replace as well, even if it
        has no row of them left. rows may be derived from the table itself.
        """
        version, stored = self._version(table), self._folders(table)
        written = self._write(table, rows)
        replaced = {_season(folder) for folder in written}
        if affected is not None:  # one row per season
            replaced |= {row[PARTITION] or None for row in affected.select(PARTITION).distinct().collect()}
        self._publish(table, [folder for folder in stored if _season(folder) not in replaced] + written, since=version)

    def replace_matching(self, table: str, rows: DataFrame, key: str) -> None:
        """Replace the stored rows that share a key with rows, a few rows of a raw table.

        Only the season folders of those loads that hold such a row are written anew.
        """
        version, stored = self._version(table), self._folders(table)
        if stored:
            reader = self.spark.read.schema(stored_schema(table)).option("basePath", self.path(table))
            placed = reader.parquet(*[f"{self.path(table)}/{folder}" for folder in stored]).select(
                key, PARTITION, F.regexp_extract("_metadata.file_path", r".*/(load=\w+)/", 1).alias("load")
            )
            held = placed.join(rows.select(key), key, "left_semi").select("load", PARTITION).distinct().collect()
            places = {(row["load"], row[PARTITION] or None) for row in held}  # one for each folder
            replaced = [folder for folder in stored if (folder.split("/")[0], _season(folder)) in places]
            kept = self._read(table, replaced, stored_schema(table)).join(rows.select(key), key, "left_anti")
            rows = kept.unionByName(rows.select(*kept.columns))
            stored = [folder for folder in stored if folder not in replaced]
        self._publish(table, stored + self._write(table, rows), since=version)

    def model(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A mart or report as last replaced."""
        folders = self._folders(name)
        return self._read(name, folders, schema or self.spark.read.parquet(f"{self.path(name)}/{folders[0]}").schema)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a model in full in place of its previous version and return it read back."""
        version, load = self._version(name), self._new_load(name)
        rows.write.parquet(f"{self.path(name)}/{load}")
        self._publish(name, [load], since=version)
        return self.model(name, rows.schema)
