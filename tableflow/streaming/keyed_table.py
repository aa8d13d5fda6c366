"""A table with one row per key, kept current by a stream.

Rows lie in hash buckets of their key. An upsert reads the buckets that its changes
fall into, merges them and writes them as a new version; other buckets stay as they
are. A version counts only once it is whole, so a batch that broke off leaves no trace.

The merge has to be repeatable: merging the same changes again must change nothing.
Then neither replayed batches nor a restart from the beginning do any harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources import folders

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """The table in folder ``path``, with one writer at a time.

    ``buckets`` is fixed when the table is first written. Choose it so that a
    bucket fits well into one task, as it is rewritten whole.
    """

    def __init__(self, path: str, key: str, schema: str, buckets: int = 64):
        self.path, self.key, self.schema, self.buckets = path.rstrip("/"), key, schema, buckets
        self._written: set[str] = set()  # bucket folders that this object wrote and that are still current
        self._replaced: list[str] = []  # those that the last version took the place of

    def _versions(self, spark: SparkSession) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in folders.names(spark, self.path) if name.startswith("version="))

    def _current(self, spark: SparkSession) -> dict[int, str]:
        """The newest folder of each bucket, whole versions only."""
        newest = {}
        for version in self._versions(spark):
            names = folders.names(spark, f"{self.path}/version={version}")
            if "_SUCCESS" in names:
                newest |= {int(n.partition("=")[2]): f"{self.path}/version={version}/{n}" for n in names if n.startswith("bucket=")}
        return newest

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table, or only some of its buckets."""
        current = self._current(spark)
        paths = [path for bucket, path in current.items() if buckets is None or bucket in buckets]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def upsert(self, changes: DataFrame, merge: Merge) -> None:
        """Replace the buckets that hold keys of ``changes`` by ``merge(their rows, changes)``.

        Changes without a key are left out. The merge returns whole rows and keeps
        every row's key.
        """
        spark = changes.sparkSession
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        changes = changes.where(F.col(self.key).isNotNull()).persist()
        try:
            touched = {row[0] for row in changes.select(bucket).distinct().collect()}  # at most one per bucket
            if not touched:
                return
            before = self._current(spark)
            merged = merge(self.read(spark, touched), changes).withColumn("bucket", bucket)
            version = max(self._versions(spark), default=-1) + 1
            merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/version={version}")
        finally:
            changes.unpersist()
        after = self._current(spark)
        # Folders written here go one version after they were replaced, when readers have moved on.
        for path in self._replaced:
            folders.remove(spark, path)
        self._replaced = [path for bucket, path in before.items() if path != after[bucket] and path in self._written]
        self._written = (self._written - set(self._replaced)) | {path for path in after.values() if path not in before.values()}

    def keep_current(self, merge: Merge) -> Callable[[DataFrame, int], None]:
        """The ``foreachBatch`` function that merges each micro-batch into the table."""
        return lambda batch, batch_id: self.upsert(batch, merge)
