"""Versioned Parquet tables below one root folder.

Spark cannot overwrite a Parquet table it is reading, and no transactional
table format is assumed. A stored table is therefore a folder of numbered,
write-once versions (``<root>/<layer>/<name>/v000001``); a version counts once
Spark has committed it (its ``_SUCCESS`` marker exists) and readers take the
highest committed one. A writer always takes a number above every existing
folder, so a write that dies part-way leaves an uncommitted folder that is
never read, and a rerun simply writes the next version.

Large tables that change a little at a time are kept in parts, such as one per
week. Their rows lie in folders partitioned by part, and a version is only a list
of the part folders it consists of, so a change writes the parts it touches and
keeps the files of all others. A version may also list folders of changed rows,
which take the place of older rows of their keys when it is read; many changes in a
row then cost no rewriting until the last one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "stored_part"
PART_LIST = "part_list"  # the one column of a version that lists parts
NO_PART = "__HIVE_DEFAULT_PARTITION__"  # the folder name Spark gives to NULL


@dataclass(frozen=True)
class Parts:
    """What a version of a table kept in parts consists of."""

    row_schema: str  # the table's columns as JSON
    folders: dict[str, str]  # each part's folder
    changes: list[str] = field(default_factory=list)  # folders of rows that replace older ones with their keys
    keys: list[str] = field(default_factory=list)
    changed_at: str | None = None  # the column that orders the changes


class TableStore:
    """Stored layer tables of one deployment or job run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {}  # part folders this object wrote, by table folder
        self._listings: dict[str, Parts | None] = {}  # part lists by version folder; versions never change

    # -- file system helpers (Hadoop API, so any cluster file system works)
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _version_numbers(self, folder: str) -> list[int]:
        """Numbers of all version folders (committed or not), ascending."""
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _committed(self, folder: str, version: int) -> bool:
        fs, p = self._fs(f"{folder}/v{version:06d}/_SUCCESS")
        return fs.exists(p)

    def _versions(self, folder: str) -> list[tuple[int, bool]]:
        return [(v, self._committed(folder, v)) for v in self._version_numbers(folder)]

    def _latest_committed(self, folder: str) -> int | None:
        """Newest committed version, probing from the top (one check when the
        last write succeeded)."""
        for v in reversed(self._version_numbers(folder)):
            if self._committed(folder, v):
                return v
        return None

    def exists_path(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def full_path(self, path: str) -> str:
        """``path`` with its file system, as catalogs show it."""
        fs, p = self._fs(path)
        return fs.makeQualified(p).toString()

    # -- table API
    def table_folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the latest committed version, or None."""
        v = self._latest_committed(self.table_folder(layer, name))
        return None if v is None else f"{self.table_folder(layer, name)}/v{v:06d}"

    def read(self, layer: str, name: str) -> DataFrame | None:
        path = self.current_path(layer, name)
        return None if path is None else self.read_version(path)

    def read_version(self, path: str) -> DataFrame:
        """Rows of one committed version."""
        listing = self.listing(path)
        return self.spark.read.parquet(path) if listing is None else self._part_rows(listing)

    def listing(self, path: str) -> Parts | None:
        """The parts that the version at ``path`` consists of; None for one not kept in parts."""
        if path not in self._listings:
            df = self.spark.read.parquet(path)
            self._listings[path] = Parts(**json.loads(df.first()[0])) if df.columns == [PART_LIST] else None
        return self._listings[path]

    def version_count(self, layer: str, name: str) -> int:
        return sum(1 for _, ok in self._versions(self.table_folder(layer, name)) if ok)

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back."""
        folder = self.table_folder(layer, name)
        numbers = self._version_numbers(folder)
        path = f"{folder}/v{(numbers[-1] + 1) if numbers else 1:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    # -- notes beside a version, in files that readers of the table skip
    def note(self, path: str, name: str, text: str) -> None:
        fs, p = self._fs(f"{path}/_{name}")
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def noted(self, path: str, name: str) -> str | None:
        fs, p = self._fs(f"{path}/_{name}")
        if not fs.exists(p):
            return None
        file = fs.open(p)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        file.close()
        return text

    def changed_rows(self, before: str, after: str) -> tuple[DataFrame, DataFrame] | None:
        """Rows of two versions without the parts that both have; None if the older one is not whole any more."""
        listings = self.listing(before), self.listing(after)
        if None in listings or any(x.changes for x in listings):
            return self.read_version(before), self.read_version(after)
        shared = set(listings[0].folders.values()) & set(listings[1].folders.values())
        own = [{part: path for part, path in x.folders.items() if path not in shared} for x in listings]
        if not all(self.exists_path(path) for path in own[0].values()):
            return None
        return self._part_rows(listings[0], set(own[0])), self._part_rows(listings[1], set(own[1]))

    # -- tables kept in parts
    def parts(self, layer: str, name: str) -> Parts | None:
        """The current version's list of parts; None for a table not kept in parts."""
        path = self.current_path(layer, name)
        return None if path is None else self.listing(path)

    def _part_rows(self, listing: Parts, only: set[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(listing.row_schema))
        folders = [path for part, path in listing.folders.items() if only is None or part in only]
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        if not listing.changes:
            return rows
        changed = self.spark.read.schema(schema).parquet(*listing.changes).withColumn("_changed_at", F.col(listing.changed_at))
        rows = rows.withColumn("_changed_at", F.lit(None).cast(schema[listing.changed_at].dataType)).unionByName(changed)
        # Rows with a NULL key replace none and are not replaced: each is a group of its own.
        no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in listing.keys])
        rows = rows.withColumn("_alone", F.when(no_key, F.monotonically_increasing_id()))
        newest = F.max("_changed_at").over(Window.partitionBy(*listing.keys, "_alone"))
        rows = rows.withColumn("_newest", newest).where(F.col("_changed_at").eqNullSafe(F.col("_newest")))
        return rows.select(*schema.names)

    def write_parts(
        self, df: DataFrame, layer: str, name: str, divided_by: str, replacing: set[str] | None = None
    ) -> DataFrame:
        """Write ``df``, divided by the SQL expression ``divided_by``, as the next version
        and return the table. With ``replacing`` it takes the place of those parts only.

        Spark spreads the rows by part before writing and splits large parts over
        several tasks, so there are few files per part and no task holds a whole one.
        """
        folder = self.table_folder(layer, name)
        rows_folder = f"{folder}/rows-{uuid.uuid4().hex}"
        rows = df.withColumn(PART, F.expr(divided_by).cast("string")).hint("rebalance", PART)
        rows.write.partitionBy(PART).parquet(rows_folder)
        fs, path = self._fs(rows_folder)
        folders = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        written = {f.split("=", 1)[1]: f"{rows_folder}/{f}" for f in folders if f.startswith(f"{PART}=")}
        kept = {} if replacing is None else self.parts(layer, name).folders
        parts = {part: path for part, path in kept.items() if part not in replacing} | written
        self._written.setdefault(folder, set()).update(written.values())
        self._write_listing(Parts(df.schema.json(), parts), layer, name)
        return self.read(layer, name)

    def _write_listing(self, parts: Parts, layer: str, name: str) -> None:
        """Make ``parts`` the next version; it counts from here on."""
        listing = json.dumps(asdict(parts))
        self.write(self.spark.range(0, 1, 1, 1).select(F.lit(listing).alias(PART_LIST)), layer, name)

    def apply_changes(
        self, changes: str, row_schema: StructType, layer: str, name: str, keys: Sequence[str], changed_at: str,
        divided_by: str | None = None,
    ) -> None:
        """Let the rows stored in the folder ``changes`` replace those with their keys, as
        the next version of a table kept in parts. NULL keys replace nothing.

        ``changed_at`` is one value per folder and greater than in all before. Nothing
        is rewritten unless ``divided_by`` is given: then this and all earlier changes
        are worked into the parts at once.
        """
        parts = self.parts(layer, name) or Parts(row_schema.json(), {})
        # Changes without rows have no folder.
        folders = [*parts.changes, changes] if self.exists_path(changes) else parts.changes
        parts = replace(parts, changes=folders, keys=list(keys), changed_at=changed_at)
        if divided_by is None:
            self._write_listing(parts, layer, name)
        else:
            self.write_parts(self._part_rows(parts), layer, name, divided_by)

    def merge_parts(
        self,
        delta: DataFrame,
        layer: str,
        name: str,
        keys: Sequence[str],
        divided_by: str,
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> DataFrame:
        """Fold ``delta`` into a table kept in parts, rewriting only the parts that
        receive a row or hold one with the key of a delta row (NULL equals NULL here).

        ``combine`` gets the rows of those parts and the delta, and returns the parts'
        new rows. To find the parts, only keys are read. The delta is read three times:
        pass stored rows. What reaches the driver is the list of touched parts.
        """
        listing = self.parts(layer, name)
        if listing is None or listing.changes:
            return self.write_parts(combine(self.read(layer, name), delta), layer, name, divided_by)
        part = F.coalesce(F.expr(divided_by).cast("string"), F.lit(NO_PART)).alias(PART)
        stored = self._part_rows(listing).select(part, *keys)
        changed = delta.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        touched = stored.join(changed, same_key, "left_semi").select(PART).union(delta.select(part)).distinct()
        replacing = {r[0] for r in touched.collect()}
        rows = combine(self._part_rows(listing, replacing), delta)
        return self.write_parts(rows, layer, name, divided_by, replacing)

    def drop_replaced_parts(self, layer: str, name: str) -> None:
        """Delete the part folders that this object wrote and a later version replaced.
        For jobs that write many versions in a row and read only the last."""
        folder = self.table_folder(layer, name)
        replaced = self._written.get(folder, set()) - set(self.parts(layer, name).folders.values())
        for path in replaced:
            fs, p = self._fs(path)
            fs.delete(p, True)
        self._written[folder] = self._written.get(folder, set()) - replaced

    # -- append-only tables (raw loads): one committed folder per load batch
    def append_batch(self, df: DataFrame, layer: str, name: str) -> str:
        """Append ``df`` as a new batch folder; it counts once committed."""
        folder = self.table_folder(layer, name)
        numbers = self._version_numbers(folder)
        path = f"{folder}/v{(numbers[-1] + 1) if numbers else 1:06d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def committed_paths(self, layer: str, name: str) -> list[str]:
        folder = self.table_folder(layer, name)
        return [f"{folder}/v{v:06d}" for v, ok in self._versions(folder) if ok]

    def read_batches(self, layer: str, name: str) -> DataFrame | None:
        """Union of all committed batches, or None when there are none."""
        paths = self.committed_paths(layer, name)
        if not paths:
            return None
        return self.spark.read.parquet(*paths)
