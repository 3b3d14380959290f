"""Versioned publication of result tables.

Every attempt to publish a version writes to a folder of its own, ``<root>/v=<n>/<attempt>/``, with
one Parquet table per result (and the profiles also as JSON lines).  The version becomes visible
when ``<root>/_manifest`` names that folder, after every table is written.  So a reader never sees a
half-written version, earlier versions are never touched, and an attempt that fails leaves nothing
in the way of the next.

Tables kept in buckets are published in part: a version writes only the buckets that changed, and a
reader takes the newest folder of every bucket.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"


def at_once(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """``work`` on every item at the same time, for small Spark jobs that would leave most cores idle one by one."""
    items = list(items)
    if len(items) < 2:
        return [work(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        # Every thread gets a function of its own, which carries the caller's job properties over.
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]]


def _listed_together(spark: SparkSession, folders: list) -> list[list]:
    """``folders`` in groups that Spark lists at once; for more it starts a job, which takes longer than listing a few groups."""
    n = max(1, int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")))
    return [folders[i:i + n] for i in range(0, len(folders), n)]


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{MANIFEST}")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``, or None when nothing is published."""
    m = _manifest(spark, root)
    if m is None:
        return None
    return m.agg(F.max("version")).first()[0]


class NewVersion:
    """A version in the making.  Its tables can be written at any time and side by side; readers see them once it is committed."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        self.spark = spark
        self.root = root
        self.version = version
        self.folder = f"v={version}/{uuid.uuid4().hex}"
        self.entries: list[tuple] = []

    def write_table(self, name: str, df: DataFrame, as_json: bool = False, count_rows: bool = True) -> int | None:
        """Write a whole table; returns its row count, counted from the written files (None without ``count_rows``)."""
        path = f"{self.root}/{self.folder}/{name}"
        df.write.parquet(path)
        if as_json:
            df.write.json(f"{path}_json")
        rows = self.spark.read.parquet(path).count() if count_rows else None
        self.entries.append((self.version, name, rows, self.folder))
        return rows

    def write_buckets(self, name: str, df: DataFrame, buckets: list[int]) -> DataFrame:
        """Write all rows of these ``buckets`` of a table with a column ``bucket``; returns them as written."""
        path = f"{self.root}/{self.folder}/{name}"
        # A fixed number of tasks: small tables would otherwise go to a single task that writes all buckets in turn.
        tasks = max(1, min(len(buckets), 2 * self.spark.sparkContext.defaultParallelism))
        df.repartition(tasks, "bucket").write.partitionBy("bucket").parquet(path)
        parts, present = [], set()
        for group in _listed_together(self.spark, buckets):
            folders = f"{path}/bucket={{{','.join(map(str, group))}}}"
            try:
                part = self.spark.read.schema(df.schema).option("basePath", path).parquet(folders)
            except AnalysisException:  # none of these buckets has rows
                continue
            parts.append(part.select(*df.columns))
            present |= {int(found[1]) for f in part.inputFiles() if (found := re.search(r"/bucket=(-?\d+)/[^/]*$", f))}
        self.entries += [(self.version, f"{name}/bucket={b}", None, self.folder if b in present else None) for b in buckets]
        if parts:
            return reduce(DataFrame.union, parts)
        # An empty file keeps the columns known while no bucket has rows.
        self.spark.createDataFrame([], df.drop("bucket").schema).write.parquet(f"{path}/columns")
        self.entries.append((self.version, f"{name}/columns", None, self.folder))
        return self.spark.createDataFrame([], df.schema)

    def commit(self) -> None:
        entry = self.spark.createDataFrame(self.entries, "version int, table_name string, rows bigint, folder string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}")


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    version: int | None = None,
    json_tables: tuple[str, ...] = (),
    count_rows: bool = True,
    bucketed: dict[str, DataFrame] | None = None,
    changed: dict[str, list[int]] | None = None,
) -> tuple[int, dict[str, int | None]]:
    """Write ``tables`` as one new version (or as ``version``) and commit it.

    Returns the version and the row count of every written table, counted from
    the written files (None when ``count_rows`` is off).  ``bucketed`` tables have a column
    ``bucket`` and hold all rows of their ``changed`` buckets; other buckets stay as they were.
    """
    if version is None:
        version = (latest_version(spark, root) or 0) + 1
    new = NewVersion(spark, root, version)
    rows = {name: new.write_table(name, df, name in json_tables, count_rows) for name, df in tables.items()}
    at_once(spark, lambda t: new.write_buckets(*t, (changed or {}).get(t[0], [])), (bucketed or {}).items())
    new.commit()
    return version, rows


def _table_path(spark: SparkSession, root: str, table: str, version: int | None) -> str:
    """Where the given (default: latest) committed version keeps ``table``."""
    manifest = _manifest(spark, root)
    if manifest is not None:
        version = version or latest_version(spark, root)
        folder = manifest.filter((F.col("version") == version) & (F.col("table_name") == table)).agg(F.max("folder"))
        if found := folder.first()[0]:
            return f"{root}/{found}/{table}"
    raise FileNotFoundError(f"no published version of {table} under {root}")


def read_table(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """One table of the given (default: latest) committed version."""
    return spark.read.parquet(_table_path(spark, root, table, version))


def bucket_folders(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """Newest folder of every bucket of every table as of the given (default: latest) version; empty if there is none."""
    parts = _manifest(spark, root)
    if parts is None:
        return {}
    if version is not None:
        parts = parts.filter(F.col("version") <= version)
    newest = parts.filter(F.col("table_name").contains("/")).groupBy("table_name").agg(
        F.max(F.struct("version", "folder")).alias("newest")
    )
    return {r[0]: r[1] for r in newest.select("table_name", "newest.folder").filter("folder IS NOT NULL").collect()}


def read_buckets(
    spark: SparkSession, root: str, table: str, version: int | None = None, buckets: list[int] | None = None,
    folders: dict[str, str] | None = None, schema: T.StructType | None = None,
) -> DataFrame:
    """A bucketed table as of the given (default: latest) version; only some ``buckets`` if given.

    Who reads several tables of one version gets their ``folders`` once, with ``bucket_folders``.
    """
    if folders is None:
        folders = bucket_folders(spark, root, version)
    wanted = None if buckets is None else {f"{table}/columns", *[f"{table}/bucket={b}" for b in buckets]}
    paths = [f"{root}/{f}/{name}" for name, f in folders.items() if name.startswith(f"{table}/") and (wanted is None or name in wanted)]
    if not paths:
        if schema is not None and any(name.startswith(f"{table}/") for name in folders):
            return spark.createDataFrame([], schema)  # the table has rows, but none in these buckets
        raise FileNotFoundError(f"no published version of {table} under {root}")
    if schema is None:
        return spark.read.parquet(*paths)
    return reduce(DataFrame.union, [spark.read.schema(schema).parquet(*group) for group in _listed_together(spark, paths)])


def read_json_table(spark: SparkSession, root: str, table: str, schema, version: int | None = None) -> DataFrame:
    """A table published as JSON lines, read back with its schema."""
    return spark.read.schema(schema).json(f"{_table_path(spark, root, table, version)}_json")


def read_json_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Tables stored as whole JSON documents, such as an array over several lines: one row per object."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
