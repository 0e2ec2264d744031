"""A stored table that grows by named parts, such as days or batches.

Appending writes the rows of new parts only and never touches older ones. A part that is in
the table already is left out, so repeating a batch changes nothing, and the parts of one
append appear together or not at all. Many appends leave many small files: ``compact`` writes
the table anew in one piece, optionally reduced, and keeps the record of its parts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.table_set import Manifest


class PartedTable:
    """Parquet table under ``root``; ``part`` is the text column that names each row's part."""

    def __init__(self, spark: SparkSession, root: str, part: str = "part"):
        self.spark, self.part = spark, part
        self._manifest = Manifest(spark, root)

    def parts(self) -> list[str]:
        """The parts in the table, in the order in which they came."""
        return self._manifest.read().get("parts", [])

    def append(self, rows: DataFrame, part: Column) -> list[str]:
        """Add the ``rows`` whose ``part`` isn't in the table yet, and return their parts. A
        row whose part is null belongs to the part without a name."""
        version = self._manifest.version()
        state = self._manifest.read(version)
        named = rows.withColumn(self.part, F.coalesce(part.cast("string"), F.lit("")))
        if state:
            named = named.where(~F.col(self.part).isin(state["parts"])).select(StructType.fromJson(state["schema"]).names)
        folder = self._manifest.new_folder("rows")
        named.write.parquet(folder)
        written = self.spark.read.schema(named.schema).parquet(folder)
        new = sorted(r[0] for r in written.select(self.part).distinct().collect())
        if new or not state:
            self._manifest.publish({"schema": named.schema.jsonValue(), "parts": state.get("parts", []) + new,
                                    "folders": state.get("folders", []) + [folder]}, version)
        return new

    def read(self) -> DataFrame:
        """All rows of all parts."""
        state = self._manifest.read()
        if not state:
            raise FileNotFoundError(f"no part has been added to {self._manifest.root}")
        return self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(*state["folders"])

    def compact(self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write the table anew in one folder, reduced by ``combine`` if given, which must
        keep the columns. Nothing happens if no part has come since the last time."""
        version = self._manifest.version()
        state = self._manifest.read(version)
        if not state or state["folders"] == state.get("compact"):
            return
        folder = self._manifest.new_folder("rows")
        combine(self.read()).select(StructType.fromJson(state["schema"]).names).write.parquet(folder)
        self._manifest.publish({**state, "folders": [folder], "compact": [folder]}, version)
