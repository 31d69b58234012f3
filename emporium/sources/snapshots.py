"""A table kept as numbered snapshot versions with commit markers.

``<root>/data/v=<n>`` holds version n and ``<root>/commits/v=<n>`` its
marker, written after the data.  Readers take the newest committed version;
rewriting an uncommitted version is safe, so a replayed streaming batch
that writes version n again leaves the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = T.StructType([T.StructField("v", T.LongType(), False), T.StructField("note", T.StringType(), True)])


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def versions(self) -> list[int]:
        try:
            rows = self.spark.read.schema(_MARKER).json(os.path.join(self.root, "commits")).select("v").collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise
        return sorted({r["v"] for r in rows})

    def latest_version(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def before(self, version: int) -> DataFrame:
        """The newest committed version below ``version``, which is what ``version`` builds on."""
        earlier = [v for v in self.versions() if v < version]
        return self.read(earlier[-1]) if earlier else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, "data", f"v={v}"))

    def publish(self, df: DataFrame, version: int, note: str = "") -> None:
        """Write ``df`` as ``version`` and commit it (the marker is written last)."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(
            os.path.join(self.root, "data", f"v={version}"))
        marker = self.spark.createDataFrame([(version, note)], _MARKER).drop("v")
        marker.coalesce(1).write.mode("overwrite").json(os.path.join(self.root, "commits", f"v={version}"))
