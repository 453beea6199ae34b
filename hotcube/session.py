"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that persist state (a stored cube, a report being published, a
streaming checkpoint) write under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor and a restarted driver see
the same files. Only a local session without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import gc
import hashlib
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: What ``stored`` wrote in this process and where, until it is discarded.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions when absent)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="hotcube-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "cubes", "2015")``."""
    return "/".join([shared_dir(spark), "hotcube", *parts])


def folder_key(folder: str) -> str:
    """Short stable name for an input folder, to keep its stored state apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path under the shared folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder as Parquet and read back, which cuts its lineage.

    Hand the result to ``discard`` once nothing that is still to be computed reads it.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stored")
    df.write.parquet(path)
    kept = spark.read.schema(df.schema).parquet(path)
    _folders[kept] = path
    return kept


def discard(*frames: DataFrame) -> None:
    """Delete the folders that ``stored`` wrote for these DataFrames in this process; others are left alone."""
    for df in frames:
        path = _folders.pop(df, None)
        if path is not None:
            FileSystemPaths(df.sparkSession).delete(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It does so when the JVM collects the plans' memory, which a driver with enough
    of it may put off until the executors' disks are full. Spark's event queues refer to
    the last plan that ended, so a tiny one takes its place first.
    """
    spark.range(1).write.format("noop").mode("overwrite").save()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class FileSystemPaths:
    """Thin access to the Hadoop filesystem of a path (any URI scheme)."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        return bool(self._fs(path).isFile(self._path(path)))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def replace(self, src: str, dst: str) -> None:
        """Rename ``src`` onto ``dst`` in one step, replacing a file already there."""
        jvm = self._jvm
        src_path, dst_path = self._path(src), self._path(dst)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_path.toUri(), self._conf)
        gateway = self._spark.sparkContext._gateway
        options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context.rename(src_path, dst_path, options)

    def delete(self, path: str) -> bool:
        return bool(self._fs(path).delete(self._path(path), True))

    def mkdirs(self, path: str) -> bool:
        return bool(self._fs(path).mkdirs(self._path(path)))

    def list(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(s.getPath().toString()) for s in self._fs(path).listStatus(self._path(path))]

    def signature(self, path: str) -> str:
        """Short name of the files under a folder, at any depth: another one once a file is added or changed."""
        files, seen = self._fs(path).listFiles(self._path(path), True), []
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:16]

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
