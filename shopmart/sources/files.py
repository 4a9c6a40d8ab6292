"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions


def list_file_versions(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List each file's ``changed_at`` and ``version``, a hash of its path, size and mtime."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.coalesce(get_shuffle_partitions(spark)).select(
        F.xxhash64("path", "length", "modificationTime").alias("version"),
        F.col("modificationTime").alias("changed_at"),
    )


def fingerprint(spark: SparkSession, paths: list[str]) -> int:
    """Hash the path, size and mtime of all files under ``paths``, without opening them."""
    return (
        list_file_versions(spark, paths)
        .agg(F.zeroifnull(F.bit_xor("version")))
        .first()[0]
    )


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._locate("").getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._locate("")).toString()

    def exists(self, name: str) -> bool:
        """Check whether the named file or subdirectory exists."""
        return self._system.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List the sorted names in a subdirectory, excluding hidden and marker files."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(name))
        )
        return sorted(child for child in names if not child.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read(name).decode()

    def read(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, with the same guarantees as :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._locate(f".draft-{uuid.uuid4().hex}")
        target_path = self._locate(name)
        self._system.mkdirs(target_path.getParent())
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only for output the caller has just written."""
        if not self._system.delete(self._locate(name), True) and self.exists(name):
            raise OSError(f"{self.path}/{name} could not be deleted")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file that is small enough to fit in memory."""
    parent_dir, _, name = str(path).rpartition("/")
    return Folder(spark, parent_dir or ".").read_text(name)
