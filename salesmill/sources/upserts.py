"""A merge-on-read table whose upsert cost scales with the number of changed rows in each batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.sources.lake import Lake

_MAX_VERSIONS = 100


class UpsertTable:
    """A table with one row per ``key`` (using null-safe equality), stored as a snapshot plus per-batch deltas.

    The snapshot and each delta are versioned partitions, and reads return the latest row per key. A manifest, written
    after the data, lists the active versions. When delta rows outnumber snapshot rows or the version count exceeds
    ``_MAX_VERSIONS``, all versions are compacted into a new snapshot.
    """

    def __init__(self, lake: Lake, name: str, schema: str, key: Sequence[str]) -> None:
        self.versions = lake.table(
            f"{name}/versions", f"{schema}, version bigint", "version"
        )
        self._record = lake.record(f"{name}/current")
        self._key = key

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._state()["versions"])

    def upsert(self, changes_df: DataFrame, batch_id: str) -> None:
        """Upsert ``changes_df`` by key, unless ``batch_id`` is the most recently applied batch."""
        state = self._state()
        if batch_id == state["batch"]:
            # Evaluate the replayed batch anyway: a stream commits its state only when the batch is computed.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        version = max(state["versions"], default=0) + 1
        versions = [*state["versions"], version]
        row_counts = [*state["sizes"], self._store(version, changes_df)]
        if sum(row_counts[1:]) <= row_counts[0] and len(versions) <= _MAX_VERSIONS:
            self._record.write(
                {"batch": batch_id, "versions": versions, "sizes": row_counts}
            )
            return
        snapshot_row_count = self._store(version + 1, self._latest(versions))
        self._record.write(
            {
                "batch": batch_id,
                "versions": [version + 1],
                "sizes": [snapshot_row_count],
            }
        )
        for compacted_version in versions:
            self.versions.partition(compacted_version).clear()

    def _state(self) -> dict:
        return self._record.read() or {"batch": None, "versions": [], "sizes": []}

    def _store(self, version: int, df: DataFrame) -> int:
        self.versions.partition(version).replace(df)
        return self.versions.partition(version).read().count()

    def _latest(self, versions: list[int]) -> DataFrame:
        df = self.versions.read().filter(F.col("version").isin(versions))
        if len(versions) > 1:
            df = (
                df.groupBy(*self._key)
                .agg(F.max_by(F.struct("*"), "version").alias("row"))
                .select("row.*")
            )
        return df.drop("version")
