"""Landing: source files, point-of-sale shard tables and the store worksheet
are written once, as text, to a landing folder.

Every landed row keeps its source values as text (NULL stays NULL), gains the
run's UTC landing instant as ``ingestion_timestamp``, and is written to
``<landing>/raw/<dataset>`` in batches partitioned by its source name
(``source_file`` for files, ``shard_name`` for shards). A source is landed once:
only sources that no completed batch holds are read. Files are read per format in one Spark job each and written in one job per dataset; a file or
shard that cannot be read is reported and the others still land.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.landed import parse_sheet_dates

# File-fed datasets and their source folders.
FILE_DATASETS = ("suppliers", "warehouses", "products", "inventory", "shipments")
# Readers by (case-sensitive) file extension.
FILE_FORMATS = {".csv": "csv", ".json": "json", ".parquet": "parquet"}
# CSV cells that mean "no value" when ``preserve_empty`` is off: the missing-value
# markers that text exports of data tools use.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# Batches are marked complete here, after their empty sources are noted too.
SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
OUTCOME_SCHEMA = "dataset string, file_name string, rows bigint, status string"
SHARD_OUTCOME_SCHEMA = "shard_name string, rows bigint, status string"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _statuses(spark: SparkSession, path: str):
    fs, p = _fs(spark, path)
    return fs.listStatus(p)


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """(relative name, path, path URI) of every file below a folder.

    Readers take the plain path; ``_metadata.file_path`` reports the encoded
    URI, so both are kept to map rows back to their file.
    """
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    base = fs.getFileStatus(root).getPath().toUri().getPath().rstrip("/") + "/"
    out = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        uri = status.getPath().toUri()
        rel = uri.getPath()[len(base):]
        if rel.split("/")[-1].startswith((".", "_")):
            continue
        plain = status.getPath().toString()
        # The URI form of a path rebuilt from its string is what file sources report.
        reported = spark._jvm.org.apache.hadoop.fs.Path(plain).toUri().toString()
        out.append((rel, plain, reported))
    return sorted(out)


def committed_batches(spark: SparkSession, folder: str) -> list[str]:
    """Batch folders of a landing dataset whose write was completed."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    batches = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("batch-")]
    done = [p.toString() for p in batches if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(done)


def landed_sources(spark: SparkSession, folder: str, column: str) -> set[str]:
    """Source names in the committed batches of a landing dataset.

    A batch has a partition folder per source with rows; sources without rows
    are listed in its table of empty sources.
    """
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    prefix = f"{column}="
    found = set()
    for batch in committed_batches(spark, folder):
        fs, path = _fs(spark, batch)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        found |= {unescape(name[len(prefix):]) for name in names if name.startswith(prefix)}
        if "_empty" in names:
            found |= {row[0] for row in spark.read.parquet(f"{batch}/_empty").collect()}
    return found


def _as_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def _reader(spark: SparkSession, fmt: str):
    if fmt == "csv":
        # Header row; every value as text; RFC 4180 quoting; empty cells NULL.
        return (
            spark.read.format("csv")
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("enforceSchema", False)
        )
    if fmt == "json":
        # One document per file holding an array of records; values as text.
        # A malformed document fails instead of becoming a row of its own.
        options = {"multiLine": True, "primitivesAsString": True, "mode": "FAILFAST"}
        return spark.read.format("json").options(**options)
    # Merging footers surfaces files whose column types conflict at read time,
    # so such a group is read file by file instead.
    return spark.read.format("parquet").option("mergeSchema", True)


def _split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Records of a JSON document that is an array of flat records, cut at their closing
    braces so that many tasks parse it; None if that is not what the document is.

    A brace inside a value or a nested record leaves a piece that does not parse.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select("value", F.col("_metadata.file_path").alias("_uri"))
    record = F.concat(F.regexp_replace("value", r"^\s*[\[,]\s*", ""), F.lit("}"))
    pieces = pieces.withColumn("record", F.from_json(record, "map<string,string>"))
    last, first = F.col("value").rlike(r"^\s*\]\s*\z"), F.col("value").rlike(r"^\s*\[")
    proper = F.col("record").isNotNull() & F.col("value").rlike(r"^\s*[\[,]\s*\{")
    found = pieces.agg(
        F.count_if(last).alias("ends"),
        F.count_if(first).alias("starts"),
        F.count_if(~last & ~proper).alias("broken"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("record"))))).alias("names"),
    ).first()
    if (found.ends, found.starts, found.broken) != (1, 1, 0):
        return None
    return pieces.where(~last).select(*[F.col("record")[name].alias(name) for name in found.names], "_uri")


@dataclass
class LandingRun:
    """One landing run into ``landing_root`` at one UTC instant."""

    spark: SparkSession
    landing_root: str
    run_ts: datetime = None
    # Keep blank and NA-like cells of CSV files as text; False lands them as NULL.
    preserve_empty: bool = True
    # Larger JSON documents, in bytes, are parsed by several tasks if they are plain arrays.
    split_json_above: int = 128 << 20

    def __post_init__(self):
        self.run_ts = self.run_ts or datetime.now(timezone.utc)

    def dataset_folder(self, dataset: str) -> str:
        return f"{self.landing_root.rstrip('/')}/raw/{dataset}"

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ingestion_timestamp", F.lit(self.run_ts))

    def _land(self, df: DataFrame, target: str, column: str, names: Sequence[str]) -> dict[str, int]:
        """Write the rows of the sources ``names`` as one batch; returns rows per source.

        The batch counts once it is complete, so a stopped or failed write
        leaves nothing that is ever read, and its sources are landed again.
        """
        batch = f"{target}/batch-{uuid.uuid4().hex}"
        writer = self._stamp(df).write.partitionBy(column).option(SUCCESS_MARKER, False)
        writer.parquet(batch)
        rows = {name: 0 for name in names}
        if any("=" in s.getPath().getName() for s in _statuses(self.spark, batch)):
            counts = self.spark.read.parquet(batch).groupBy(F.col(column).cast("string")).count()
            rows |= dict(map(tuple, counts.collect()))
        empty = [(name,) for name, count in rows.items() if not count]
        if empty:
            self.spark.createDataFrame(empty, f"{column} string").write.parquet(f"{batch}/_empty")
        fs, marker = _fs(self.spark, f"{batch}/_SUCCESS")
        fs.create(marker).close()
        return rows

    # -- files
    def _read_files(self, fmt: str, files: list[tuple[str, str, str]], dataset: str) -> DataFrame:
        mapping = self.spark.createDataFrame(
            [(uri, f"{dataset}/{rel}") for rel, _, uri in files], "_uri string, source_file string"
        )
        paths, frames = [path for _, path, _ in files], []
        if fmt == "json":
            large = [p for p in paths if _fs(self.spark, p)[0].getFileStatus(_fs(self.spark, p)[1]).getLen() > self.split_json_above]
            split = {p: df for p in large if (df := _split_records(self.spark, p)) is not None}
            paths, frames = [p for p in paths if p not in split], list(split.values())
        if paths:
            frames.append(_reader(self.spark, fmt).load(paths).select("*", F.col("_metadata.file_path").alias("_uri")))
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        tagged = _as_text(df.join(mapping, "_uri").drop("_uri"), keep=("source_file",))
        if fmt != "csv":
            return tagged
        cells = [c for c in tagged.columns if c != "source_file"]
        if self.preserve_empty:
            return tagged.fillna("", cells)
        return tagged.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in cells], "source_file")

    def file_rows(self, source_root: str, dataset: str) -> DataFrame:
        """Rows that each source file of a dataset holds now, landed or not."""
        files = list_files(self.spark, f"{source_root.rstrip('/')}/{dataset}")
        counts = self.spark.createDataFrame([], "source_file string, count bigint")
        for extension, fmt in FILE_FORMATS.items():
            group = [f for f in files if f[0].endswith(extension)]
            if group:
                rows = self._read_files(fmt, group, dataset).groupBy("source_file").count()
                names = self.spark.createDataFrame([(f"{dataset}/{f[0]}",) for f in group], "source_file string")
                counts = counts.unionByName(names.join(rows, "source_file", "left").fillna(0, ["count"]))
        return counts

    def land_files(self, source_root: str, datasets: Sequence[str] = FILE_DATASETS) -> DataFrame:
        """Land every new csv, json or parquet file of each dataset folder."""
        outcomes: list[tuple] = []
        for dataset in datasets:
            files = list_files(self.spark, f"{source_root.rstrip('/')}/{dataset}")
            target = self.dataset_folder(dataset)
            done = landed_sources(self.spark, target, "source_file")
            by_format: dict[str, list[tuple[str, str, str]]] = {}
            for rel, path, uri in files:
                ext = "." + rel.rsplit(".", 1)[-1] if "." in rel.split("/")[-1] else ""
                fmt = FILE_FORMATS.get(ext)
                if fmt is None:
                    outcomes.append((dataset, rel, None, "skipped"))
                elif f"{dataset}/{rel}" in done:
                    outcomes.append((dataset, rel, None, "already_landed"))
                else:
                    by_format.setdefault(fmt, []).append((rel, path, uri))
            frames, failed = [], []
            for fmt, group in by_format.items():
                frames += self._readable(fmt, group, dataset, failed)
            outcomes += [(dataset, rel, None, "failed") for rel in failed]
            if frames:
                landed = frames[0]
                for f in frames[1:]:
                    landed = landed.unionByName(f, allowMissingColumns=True)
                names = [f"{dataset}/{f[0]}" for group in by_format.values() for f in group if f[0] not in failed]
                try:
                    rows = self._land(landed, target, "source_file", names)
                except (PySparkException, Py4JJavaError):
                    # A file that only fails while its rows are read: land file by file.
                    rows = {}
                    for fmt, group in by_format.items():
                        for file in group:
                            if file[0] in failed:
                                continue
                            try:
                                one = self._read_files(fmt, [file], dataset)
                                rows |= self._land(one, target, "source_file", [f"{dataset}/{file[0]}"])
                            except (PySparkException, Py4JJavaError):
                                outcomes.append((dataset, file[0], None, "failed"))
                outcomes += [(dataset, name.split("/", 1)[1], n, "landed") for name, n in sorted(rows.items())]
        return self.spark.createDataFrame(outcomes, OUTCOME_SCHEMA)

    def _readable(self, fmt, group, dataset, failed) -> list[DataFrame]:
        """Frames for the files of one format; a group that fails to read as a
        whole is retried file by file and the unreadable ones reported."""
        try:
            df = self._read_files(fmt, group, dataset)
            df.limit(0).collect()
            return [df]
        except (PySparkException, Py4JJavaError):
            out = []
            for rel, path, uri in group:
                try:
                    one = self._read_files(fmt, [(rel, path, uri)], dataset)
                    one.count()
                    out.append(one)
                except (PySparkException, Py4JJavaError):
                    failed.append(rel)
            return out

    # -- shards
    def land_shards(self, source: "ShardSource", pattern: str = "sales_%") -> DataFrame:
        """Land every discovered shard table not landed before, as text."""
        names = source.discover(pattern)
        target = self.dataset_folder("sales")
        done = landed_sources(self.spark, target, "shard_name")
        outcomes = [(n, None, "already_landed") for n in names if n in done]
        pending = [n for n in names if n not in done]
        if pending:
            try:
                rows = self._land(source.read_many(pending), target, "shard_name", pending)
            except (PySparkException, Py4JJavaError):
                # Land shard by shard so one unreadable table does not stop the rest.
                rows = {}
                for name in pending:
                    try:
                        one = _as_text(source.read(name)).withColumn("shard_name", F.lit(name))
                        rows |= self._land(one, target, "shard_name", [name])
                    except (PySparkException, Py4JJavaError):
                        outcomes.append((name, None, "failed"))
            outcomes += [(name, n, "landed") for name, n in rows.items()]
        return self.spark.createDataFrame(outcomes, SHARD_OUTCOME_SCHEMA)

    # -- the worksheet
    def read_sheet(self, sheet_csv: str) -> DataFrame:
        """The exported worksheet as text."""
        return _reader(self.spark, "csv").load(sheet_csv)

    def land_sheet(self, sheet_csv: str, sheet_name: str) -> DataFrame:
        """Land an exported worksheet once: dates parsed day first, everything else
        as the text in the sheet (an id of digits stays one), one landing instant.
        Raises on a sheet without data rows."""
        name = sheet_name.strip().lower().replace(" ", "_")
        target = self.dataset_folder(name)
        if committed_batches(self.spark, target):
            return read_landing(self.spark, self.landing_root, name)
        sheet = self.read_sheet(sheet_csv)
        if sheet.isEmpty():
            raise ValueError(f"worksheet {sheet_name!r} has no data rows")
        self._stamp(parse_sheet_dates(sheet)).write.parquet(f"{target}/batch-{uuid.uuid4().hex}")
        return read_landing(self.spark, self.landing_root, name)


class ShardSource:
    """A catalogue of daily shard tables: discover names, read tables."""

    def discover(self, pattern: str) -> list[str]:
        raise NotImplementedError

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def read_many(self, names: Sequence[str]) -> DataFrame:
        """The named tables as text with a ``shard_name`` column."""
        frames = [_as_text(self.read(n)).withColumn("shard_name", F.lit(n)) for n in names]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out


class JdbcShardSource(ShardSource):
    """Shard tables of a database reached over JDBC.

    ``catalog_query`` lists table names in a column ``table_name``; the names
    are filtered with LIKE in Spark, so ``_`` stays a one-character wildcard.
    ``partitioning`` (column, lower, upper, partitions) splits a large shard
    over several tasks.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict, catalog_query: str,
                 partitioning: tuple[str, int, int, int] | None = None):
        self.spark, self.url, self.properties = spark, url, properties
        self.catalog_query, self.partitioning = catalog_query, partitioning

    def discover(self, pattern: str) -> list[str]:
        names = self.spark.read.jdbc(self.url, f"({self.catalog_query}) catalog", properties=self.properties)
        rows = names.where(F.col("table_name").like(pattern)).select("table_name").distinct().orderBy("table_name")
        return [r[0] for r in rows.collect()]

    def read(self, name: str) -> DataFrame:
        if self.partitioning:
            col, lo, hi, n = self.partitioning
            return self.spark.read.jdbc(self.url, name, col, lo, hi, n, properties=self.properties)
        return self.spark.read.jdbc(self.url, name, properties=self.properties)


class FolderShardSource(ShardSource):
    """Shard tables exported as one Parquet folder per table below a root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def discover(self, pattern: str) -> list[str]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        frame = self.spark.createDataFrame([(n,) for n in names], "table_name string")
        rows = frame.where(F.col("table_name").like(pattern)).orderBy("table_name").collect()
        return [r[0] for r in rows]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def read_many(self, names: Sequence[str]) -> DataFrame:
        """One scan over all the named tables (schemas merged, so a table
        with other types fails the scan and the caller falls back to
        per-table reads); rows are tagged with their table's folder name."""
        paths = [f"{self.root}/{n}" for n in names]
        df = self.spark.read.option("mergeSchema", True).parquet(*paths)
        # The file's parent folder is the table; file paths are URL-encoded.
        encoded = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        folder = F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))
        return _as_text(df.withColumn("shard_name", folder), keep=("shard_name",))


def read_landing(spark: SparkSession, landing_root: str, dataset: str) -> DataFrame | None:
    """A landed dataset with its source-name partition column, or None.

    Batches may differ in columns; a missing one reads as NULL.
    """
    folder = f"{landing_root.rstrip('/')}/raw/{dataset}"
    batches = committed_batches(spark, folder)
    # A batch of sources that were all empty has no data files.
    filled = [b for b in batches if any(s.getPath().getName().startswith("part-") or "=" in s.getPath().getName()
                                        for s in _statuses(spark, b))]
    return spark.read.option("mergeSchema", True).parquet(*filled) if filled else None
