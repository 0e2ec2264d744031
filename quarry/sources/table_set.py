"""Tables, and models with their tables, that change together.

New contents go to fresh folders. A small file then lists the current folder of every name,
and publishing the next such file switches all of them at once: a reader sees the contents of
one run or of another, never a mix, and a run that stops half-way changes nothing. Old folders
are kept; pruning them is left to the owner."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Manifest:
    """Numbered JSON files under ``<root>/manifests``; the newest is the current state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._folder = f"{self.root}/manifests"
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the newest file, 0 if there is none."""
        folder = self._Path(self._folder)
        if not self._fs.exists(folder):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def read(self, version: int | None = None) -> dict:
        """The state of ``version``, by default the newest; empty before the first one."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self._folder}/{version:010d}.json", wholetext=True).first()[0])

    def publish(self, state: dict, after: int) -> None:
        """Make ``state`` the current one. If another run has published since version
        ``after`` was read, nothing changes and an error is raised."""
        target = self._Path(f"{self._folder}/{after + 1:010d}.json")
        draft = self._Path(f"{self._folder}/.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"{self.root} was changed by another run")

    def new_folder(self, name: str) -> str:
        """A path under the root that nothing uses yet."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"


class TableSet:
    """Named tables and models under ``root`` that are published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._manifest = Manifest(spark, root)
        self._pending: dict[str, str] = {}

    def new(self, name: str) -> str:
        """A fresh folder for the next contents of ``name``, for the caller to write."""
        self._pending[name] = self._manifest.new_folder(name)
        return self._pending[name]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next contents of the table ``name`` and return them as written."""
        path = self.new(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        """Make everything written since the last call current, in one step. Other names
        keep their contents."""
        version = self._manifest.version()
        self._manifest.publish({**self._manifest.read(version), **self._pending}, version)
        self._pending = {}

    def exists(self, name: str) -> bool:
        return name in self._manifest.read()

    def path(self, name: str) -> str:
        """The current folder of ``name``."""
        return self._manifest.read()[name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
