"""A keyed table kept current by micro-batches, merged on read.

Each micro-batch writes only its changed keys, reduced within the batch, to a
change set named by the batch id (overwrite, so a replayed batch replaces its
own change set).  Reading reduces all change sets per key: totals add up, and
"latest" keeps the row with the greatest version column.  Both reductions are
associative and commutative, so the result does not depend on batch
boundaries, and writes never rewrite the whole table.  Every `compact_every`
batches the change sets so far are folded into a snapshot, and reads start
from the newest snapshot, so reads do not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import if_small
from tessera.streaming.runner import batch_path


class MergeOnReadTable:
    """Keyed table of change sets.

    `mode` is ``"sum"`` (add `value_cols` per key) or ``"latest"`` (keep the row
    with the greatest `version_col` per key).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        mode: str,
        value_cols: list[str],
        version_col: str | None = None,
        compact_every: int = 20,
    ) -> None:
        if mode not in ("sum", "latest"):
            raise ValueError("mode must be 'sum' or 'latest'")
        if mode == "latest" and not version_col:
            raise ValueError("'latest' needs a version column")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.mode = mode
        self.value_cols = value_cols
        self.version_col = version_col
        self.compact_every = int(compact_every)

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce rows to one per key with the table's merge rule."""
        if self.mode == "sum":
            return df.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.value_cols])
        row = F.struct(*[F.col(c) for c in [self.version_col] + [v for v in self.value_cols if v != self.version_col]])
        best = df.groupBy(*self.keys).agg(F.max_by(row, F.col(self.version_col)).alias("_best"))
        return best.select(*self.keys, "_best.*")

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's changes (reduced per key first); compact now and then."""
        self.reduce(changes).write.mode("overwrite").parquet(batch_path(self.changes_path, batch_id))
        if self.compact_every > 0 and (batch_id + 1) % self.compact_every == 0:
            # Built from snapshots strictly before this batch, so a replay never
            # reads the snapshot it is rewriting.
            snapshot = self._table_as_of(batch_id, snapshot_before=batch_id)
            snapshot.write.mode("overwrite").parquet(batch_path(self.snapshots_path, batch_id))

    def rows_before(self, batch_id: int, wanted: DataFrame) -> DataFrame | None:
        """The rows of keys in `wanted` as earlier batches left them, or None before the first batch.

        Only these rows are reduced, however many keys the table has.
        """
        if not any(v < batch_id for v in complete_versions(self.spark, self.changes_path)):
            return None
        return self._table_as_of(batch_id - 1, wanted=wanted)

    def _table_as_of(
        self, batch_id: int | None, snapshot_before: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Newest usable snapshot plus the change sets after it up to `batch_id`, reduced; of keys in `wanted` if given."""
        snaps = [
            v
            for v in complete_versions(self.spark, self.snapshots_path)
            if (batch_id is None or v <= batch_id) and (snapshot_before is None or v < snapshot_before)
        ]
        base = snaps[-1] if snaps else -1
        parts = [batch_path(self.snapshots_path, base)] if snaps else []
        for v in complete_versions(self.spark, self.changes_path):
            if v > base and (batch_id is None or v <= batch_id):
                parts.append(batch_path(self.changes_path, v))
        if not parts:
            raise FileNotFoundError(self.path)
        # All have the columns of the first.  Read as one, they cost no job and no scan for each.
        df = self.spark.read.schema(self.spark.read.parquet(parts[0]).schema).parquet(*parts)
        return self.reduce(df if wanted is None else df.join(if_small(wanted.select(*self.keys)), self.keys, "left_semi"))

    def read(self) -> DataFrame:
        """The current table."""
        return self._table_as_of(None)


class VersionedTable:
    """A table written whole once per micro-batch, as folder batch=<id>.

    A batch reads the newest complete version written by an earlier batch and
    writes its own; replaying a batch after a restart rewrites the same
    version from the same inputs, so nothing is applied twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        return complete_versions(self.spark, self.path)

    def latest_before(self, batch_id: int) -> DataFrame | None:
        earlier = [v for v in self._versions() if v < batch_id]
        if not earlier:
            return None
        return self.spark.read.parquet(batch_path(self.path, earlier[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_path(self.path, batch_id))

    def latest(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(batch_path(self.path, versions[-1])) if versions else None


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete batch=<id> folders under `path` (written with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len("batch="):]))
    return sorted(out)
