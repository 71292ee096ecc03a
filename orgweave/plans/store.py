"""A versioned store of graph tables on a shared file system.

Each write is a new version folder ``v=<n>`` holding one Parquet folder per
table; a ``_COMPLETE`` marker is written last.  Readers take the newest complete
version, so a half-written version is never visible and a version being read is
never overwritten.  Paths go through Hadoop's FileSystem, so the store works on
any file system the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


class GraphStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and self._fs.exists(self._path(f"{self.root}/{name}/{MARKER}")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def next_version(self) -> int:
        root = self._path(self.root)
        taken = []
        if self._fs.exists(root):
            taken = [int(s.getPath().getName()[2:]) for s in self._fs.listStatus(root) if s.getPath().getName().startswith("v=")]
        return max(taken, default=0) + 1

    def write(self, tables: dict[str, DataFrame], version: int | None = None) -> int:
        """Write all tables as one new version and publish it by writing the marker last."""
        version = self.next_version() if version is None else version
        for name, df in tables.items():
            self.write_table(version, name, df)
        self.publish(version)
        return version

    def write_table(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return it as read back."""
        path = f"{self._version_dir(version)}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, version: int) -> None:
        self._fs.create(self._path(f"{self._version_dir(version)}/{MARKER}")).close()

    def has(self, version: int) -> bool:
        return self._fs.exists(self._path(f"{self._version_dir(version)}/{MARKER}"))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(f"{self._version_dir(version)}/{name}")
