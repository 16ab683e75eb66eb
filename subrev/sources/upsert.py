"""A table holding the latest version of each key, maintained by replayable batch merges.

Merging keeps, per key, the version that sorts first under a fixed ordering.
That choice is commutative, associative and idempotent, so the table does not
depend on batch order, and merging a batch again, whole, in part or with more
rows, is always right. Batches are appended as they come; once they outgrow the
folded base, both are folded into a new base, so the cost of folding stays in
proportion to the data merged. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from subrev.operators.dedup import first_per_key
from subrev.sources.publish import committed_versions, current_path, publish

# Batches are folded once they outgrow the base and this size, or come to this many files.
LEAST_FOLDED_BYTES = 64 << 20
MAX_FILES = 8000
WRITES_AT_ONCE = 8


class LatestVersionTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[tuple[str, bool]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)

    def _state(self) -> tuple[str | None, str]:
        """The base, if there is one, and the folder of the batches merged after it."""
        versions = committed_versions(self.spark, f"{self.root}/base")
        return (current_path(self.spark, f"{self.root}/base"),
                f"{self.root}/batches/{versions[-1] if versions else 'first'}")

    def _size(self, path: str | None) -> tuple[int, int]:
        """Bytes and files under ``path``."""
        if path is None:
            return 0, 0
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return 0, 0
        summary = fs.getContentSummary(folder)
        return summary.getLength(), summary.getFileCount()

    def merge(self, *batches: DataFrame) -> None:
        """Merge batches, each in a write of its own; several are written side by side.
        If this stops halfway, merging them again completes it."""
        base, target = self._state()

        def append(batch: DataFrame) -> None:
            batch.write.parquet(f"{target}/{uuid.uuid4().hex}")

        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            list(pool.map(append, batches))
        size, files = self._size(target)
        if size > max(self._size(base)[0], LEAST_FOLDED_BYTES) or files > MAX_FILES:
            self.compact()

    def compact(self) -> None:
        """Fold the batches into a new base. Later batches go to a folder of their own,
        so a stop before the commit leaves base and batches as they were."""
        if self._size(self._state()[1])[1]:
            publish(self.read(), f"{self.root}/base")

    def read(self) -> DataFrame:
        base, batches = self._state()
        paths = [p for p in (base, batches) if self._size(p)[1]]
        if not paths:
            raise FileNotFoundError(f"nothing merged into {self.root} yet")
        return first_per_key(self.spark.read.option("recursiveFileLookup", True).parquet(*paths), self.keys, self.order)
