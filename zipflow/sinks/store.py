"""Keyed Parquet views: write counts by key while others read them.

A view is stored in partitions (an hour, a day or a minute), each as Parquet
files.  A write never changes files: it reads the partitions that the new rows
fall in, merges the new rows by key, and writes these partitions to a folder of
its own.  Then it publishes a small manifest that names, for every partition,
the folder holding its current version.  Readers take the newest manifest and
read exactly the folders it names, so they see all of a write or nothing of it,
and a write that stops half way leaves the view as it was.

Replacing by key gives the same view when it is repeated.  Adding to counts
doesn't, so :meth:`KeyedView.add` takes the number of the stream's batch; the
manifest keeps the last one, and a batch that is replayed changes nothing.

One writer per view at a time; a second one is refused when it publishes.
"""

from __future__ import annotations

import json
import re
import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Only a session that runs in this one process may leave it unset; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="zipflow-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{scratch_root(spark)}/zipflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the shared checkpoint
    folder and return it read back: lineage is cut, the data survives executor
    loss, and a large result is stored columnar and compressed."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when there is no such path."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


class VersionedTable:
    """A small table replaced as a whole while others read it.

    Each version is written to a folder of its own, and readers take the newest
    complete one, so they never see a half-written table.  The last ``keep``
    versions stay for readers still at work; older ones written by this object
    are removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keep: int = 5):
        self.spark, self.path, self.schema, self.keep = spark, path, schema, keep
        self.written: list[str] = []

    def read(self) -> DataFrame:
        for name in reversed(subfolders(self.spark, self.path)):
            if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
        return self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> None:
        last = max([int(n) for n in subfolders(self.spark, self.path)], default=0)
        path = f"{self.path}/{last + 1:012d}"
        rows.write.parquet(path)
        self.written.append(path)
        while len(self.written) > self.keep:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


@dataclass
class Manifest:
    """Which folder holds each partition of a view, and the last batch of each stream."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    #: Folders that also hold partitions replaced since.
    mixed: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


class KeyedView:
    """A Parquet view with a key, stored partitioned by a column derived from the key.

    ``partition`` is ``(name, column)``: the partition value of a row, computed
    from its key columns (for example the day of an hour key).  It is added
    when writing and dropped when reading.  Coarser partitions mean fewer,
    larger files; a refresh rewrites only the partitions it touches.

    Replaced partitions stay for ``keep_seconds``, for readers still at work.
    After that, the object that wrote them removes them at its next write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: list[str], partition: tuple[str, Column], keep_seconds: float = 3600):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys = list(keys)
        self.partition_col, self.partition_expr = partition
        self.keep_seconds = keep_seconds
        self.max_records_per_file = 5_000_000
        self.written: set[str] = set()
        self.replaced: list[tuple[float, str]] = []

    def _files(self):
        """The view's file system, and the class of its paths."""
        to_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return to_path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), to_path

    def manifest(self) -> Manifest:
        """The newest published state; an empty one before the first write."""
        files, to_path = self._files()
        folder = to_path(f"{self.path}/manifests")
        numbers = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        newest = max((n for n in numbers if n.endswith(".json") and n[0].isdigit()), default=None)
        if newest is None:
            return Manifest()
        stream = files.open(to_path(f"{self.path}/manifests/{newest}"))
        try:
            return Manifest(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def _publish(self, new: Manifest) -> None:
        files, to_path = self._files()
        name = f"{self.path}/manifests/{new.number:012d}.json"
        draft = to_path(f"{self.path}/manifests/_{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(new.__dict__).encode()))
        stream.close()
        if files.exists(to_path(name)) or not files.rename(draft, to_path(name)):
            raise RuntimeError(f"another writer has changed {self.path} in the meantime")

    def exists(self) -> bool:
        return self.manifest().number > 0

    def _read(self, found: Manifest, names: list[str] | None = None) -> DataFrame:
        """The view's rows, or those of some partitions, from the folders that a manifest names."""
        if names is None:
            paths = {f if f not in found.mixed else f"{f}/{name}" for name, f in found.folders.items()}
        else:
            paths = {f"{found.folders[name]}/{name}" for name in names if name in found.folders}
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType(self.schema.fields + [T.StructField(self.partition_col, T.LongType())])
        return (self.spark.read.schema(stored).option("basePath", f"{self.path}/data")
                .parquet(*[f"{self.path}/data/{p}" for p in sorted(paths)]).select(*self.schema.fieldNames()))

    def _name(self, value: int | None) -> str:
        return f"{self.partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def read(self) -> DataFrame:
        """The whole view (empty when nothing was written yet)."""
        return self._read(self.manifest())

    def read_partitions(self, values: list[int]) -> DataFrame:
        """Only the rows stored in the given partitions; other folders are not listed."""
        return self._read(self.manifest(), [self._name(v) for v in values])

    def read_range(self, first: int, last: int) -> DataFrame:
        """Only the rows stored in partitions from ``first`` to ``last``, both included."""
        found = self.manifest()
        return self._read(found, [self._name(v) for v in self.values(found) if first <= v <= last])

    def values(self, found: Manifest | None = None) -> list[int]:
        """The partitions that hold rows, in order."""
        names = (n.split("=")[1] for n in (found or self.manifest()).folders)
        return sorted(int(v) for v in names if v != "__HIVE_DEFAULT_PARTITION__")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])

    def _touched(self, rows: DataFrame) -> list[int | None]:
        """The partitions that rows fall in; their number is bounded by the periods the rows cover."""
        return [r[0] for r in rows.select(self.partition_expr.cast("bigint")).distinct().collect()]

    def _write(self, last: Manifest, rows: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Store whole partitions in a new folder and publish them."""
        folder = f"version=v{last.number + 1}-{uuid.uuid4().hex[:8]}"
        # Each partition goes to as many tasks as its size needs, and small ones share a task.
        (rows.withColumn(self.partition_col, self.partition_expr.cast("bigint"))
         .hint("rebalance", self.partition_col).sortWithinPartitions(self.partition_col, *self.keys)
         .write.option("maxRecordsPerFile", self.max_records_per_file)
         .partitionBy(self.partition_col).parquet(f"{self.path}/data/{folder}"))
        self.written.add(folder)
        new = dict.fromkeys(subfolders(self.spark, f"{self.path}/data/{folder}"), folder)
        old = {name: last.folders[name] for name in new if name in last.folders}
        folders = last.folders | new
        self._publish(Manifest(last.number + 1, folders, sorted({*last.mixed, *old.values()} & set(folders.values())),
                               last.batches | dict([batch] if batch else [])))
        self._remove_replaced([f"{f}/{name}" for name, f in old.items() if f in self.written])

    def _remove_replaced(self, paths: list[str]) -> None:
        """Remove what this object wrote and replaced long enough ago."""
        now = time.monotonic()
        self.replaced += [(now, p) for p in paths]
        files, to_path = self._files()
        while self.replaced and self.replaced[0][0] <= now - self.keep_seconds:
            files.delete(to_path(f"{self.path}/data/{self.replaced.pop(0)[1]}"), True)

    def seed(self, rows: DataFrame) -> "KeyedView":
        """Create the view from an exported snapshot if it does not exist yet."""
        last = self.manifest()
        if not last.number:
            self._write(last, self._conform(rows))
        return self

    def upsert(self, new_rows: DataFrame) -> None:
        """Replace rows with the same key, add new keys, keep everything else.

        A key belongs to one partition, so only new rows of partitions that are
        already stored can replace any; the others are written without a comparison.
        """
        last, new = self.manifest(), self._conform(new_rows)
        touched = self._touched(new) if last.number else []
        if last.number and not touched:
            return
        stored = [v for v in touched if self._name(v) in last.folders]
        if not stored:
            self._write(last, new)
            return
        partition = self.partition_expr.cast("bigint")
        old = self._read(last, [self._name(v) for v in stored])
        new_keys = new.where(partition.isNull() | partition.isin(stored)).select(*self.keys).distinct()
        same_key = [old[k].eqNullSafe(new_keys[k]) for k in self.keys]
        self._write(last, old.join(new_keys, same_key, "left_anti").unionByName(new))

    def add(self, new_rows: DataFrame, stream: str, batch: int) -> None:
        """Add counts to those of the same key; a batch that was added before changes nothing."""
        last, new = self.manifest(), self._conform(new_rows)
        if last.batches.get(stream, -1) >= batch:
            return
        sums = [F.sum(f.name).alias(f.name) for f in self.schema if f.name not in self.keys]
        both = self._read(last, [self._name(v) for v in self._touched(new)]).unionByName(new)
        self._write(last, self._conform(both.groupBy(*self.keys).agg(*sums)), (stream, batch))
