"""Matrix products with exact 32-bit wraparound.

Matrices are DataFrames of indexed rows ``(key..., row_idx, vals ARRAY<INT>)``;
a grouping key lets one plan multiply many independent pairs (one per request).

Two physical strategies:

* **Broadcast** (`multiply_broadcast`): the right operands, whose total size is
  measured against the broadcast limit first, are shipped once to every task
  as a broadcast variable; each Arrow batch of left rows is multiplied with
  NumPy, so the large left side is never shuffled.  `multiply_by_columns` is
  the same product with JVM-side higher-order functions only (slower: they
  are interpreted per element), kept for plans that must avoid Python.
* **Tiled** (`multiply_tiled`): neither side is gathered.  Left rows are hashed
  into row groups of about `tile` rows, and the rows of both sides are cut into
  slices of `tile` values.  All slices of an output tile (key, row group,
  column tile) meet in one task, sorted by k tile, and are multiplied with
  NumPy as they stream by, so a task holds three tiles and sends on nothing but
  finished values.

`multiply` picks between them after measuring the right operands' size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intmath import row_times_columns
from tessera.functions.kernels import MASK32, product32, runs, signed32, sliced, stacked
from tessera.session import broadcast_limit_bytes, ensure_checkpoint_dir, if_small

DEFAULT_TILE = 512
COPY_CHUNK = 10_000


def usable_row(vals: Column, k: Column) -> Column:
    """True when `vals` holds exactly k values and none is null."""
    return vals.isNotNull() & (F.size(vals) == k) & ~F.exists(vals, lambda x: x.isNull())


def operand_bytes(b_rows: DataFrame) -> int:
    """Bytes of all right operands as INT cells (a small aggregate action)."""
    total = b_rows.agg(F.sum(F.size("vals")).alias("n")).first()["n"]
    return 4 * int(total or 0)


def columns_of(b_rows: DataFrame, key: str) -> DataFrame:
    """Valid right operands (key, row_idx, vals, k, c) as one row each: (key, k, c, bcols).

    ``bcols[j]`` is column j of the matrix.  Only call this for operands whose
    total size has been checked against the broadcast limit: a matrix becomes
    a single row.
    """
    cells = b_rows.select(key, "row_idx", "k", "c", F.posexplode("vals").alias("j", "v"))
    cols = cells.groupBy(key, "k", "c", "j").agg(
        F.sort_array(F.collect_list(F.struct("row_idx", "v"))).alias("_col")
    )
    cols = cols.select(key, "k", "c", "j", F.transform("_col", lambda e: e["v"]).alias("col"))
    per_matrix = cols.groupBy(key, "k", "c").agg(
        F.sort_array(F.collect_list(F.struct("j", "col"))).alias("_cols")
    )
    return per_matrix.select(key, "k", "c", F.transform("_cols", lambda e: e["col"]).alias("bcols"))


def multiply_by_columns(a: DataFrame, b_cols: DataFrame, on: str, broadcast: bool = True) -> DataFrame:
    """Multiply each usable row of `a` by the right operand sharing its `on` value.

    Expression form, entirely JVM-side: `b_cols` is (on, k, c, bcols).  Rows
    that do not hold exactly k non-null values are dropped.  Returns `a`'s
    columns with ``vals`` replaced by the product row (length c).
    """
    right = F.broadcast(b_cols) if broadcast else b_cols
    joined = a.join(right, on).where(usable_row(F.col("vals"), F.col("k")))
    out_cols = [c for c in a.columns if c != "vals"]
    return joined.select(*out_cols, row_times_columns(F.col("vals"), F.col("bcols")).alias("vals"))


def _gather_operands(b_rows: DataFrame, key: str | None) -> dict:
    """Right operands as {key: int64 ndarray (k x c)}; only for size-checked operands."""
    cols = [key] if key else []
    mats: dict = {}
    for r in b_rows.select(*cols, "row_idx", "vals").collect():
        mats.setdefault(r[key] if key else None, []).append((int(r["row_idx"]), r["vals"]))
    out = {}
    for kv, rows in mats.items():
        rows.sort(key=lambda t: t[0])
        out[kv] = np.array([v for _, v in rows], dtype=np.int64)
    return out


def _product_batches(batches, operands, key):
    """mapInArrow body: multiply each row's ``vals`` by its key's operand, wrapping at 32 bits."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    mats = operands.value
    for batch in sliced(batches, max((max(b.shape) for b in mats.values()), default=1)):
        n = batch.num_rows
        vals = batch.column(batch.schema.get_field_index("vals"))
        flat = pc.list_flatten(vals).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = pc.list_value_length(vals).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(starts)[:-1]])
        if key is None:
            keys = np.zeros(n, dtype=np.int64)
            lookup = {0: mats[None]}
        else:
            keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            lookup = mats
        widths = np.empty(n, dtype=np.int64)
        groups = []
        for kv in np.unique(keys):
            idx = np.nonzero(keys == kv)[0]
            b = lookup[kv.item() if hasattr(kv, "item") else kv]
            widths[idx] = b.shape[1]
            groups.append((idx, b))
        out_off = np.concatenate([[0], np.cumsum(widths)])
        out_vals = np.empty(int(out_off[-1]), dtype=np.int32)
        for idx, b in groups:
            k, c = b.shape
            a = flat[starts[idx][:, None] + np.arange(k)]
            out_vals[out_off[idx][:, None] + np.arange(c)] = signed32(product32(a, b))
        new_vals = pa.ListArray.from_arrays(pa.array(out_off.astype(np.int32)), pa.array(out_vals, type=pa.int32()))
        arrays = [new_vals if f.name == "vals" else batch.column(i) for i, f in enumerate(batch.schema)]
        yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


class PreparedOperands:
    """Right operands gathered once and shipped to every task as a broadcast variable.

    Only build this for operands whose size has been checked against the
    broadcast limit.  Reusing one instance across micro-batches avoids
    gathering the operands again for every batch.
    """

    def __init__(self, b_rows: DataFrame, key: str | None) -> None:
        spark = b_rows.sparkSession
        self.key = key
        self.matrices = spark.sparkContext.broadcast(_gather_operands(b_rows, key))
        if key is None:
            first = b_rows.select("k").first()
            self.k = None if first is None else int(first[0])
            self.shape = None
        else:
            self.k = None
            shape_rows = [(r[key], int(r["k"])) for r in b_rows.select(key, "k").dropDuplicates([key]).collect()]
            key_type = b_rows.schema[key].dataType.simpleString()
            self.shape = spark.createDataFrame(shape_rows, f"{key} {key_type}, k bigint")

    def multiply(self, a: DataFrame) -> DataFrame:
        """Multiply each usable row of `a` (with column ``vals`` and the key) by its operand."""
        key = self.key
        if key is None:
            if self.k is None:
                return a.limit(0)
            usable = a.where(usable_row(F.col("vals"), F.lit(self.k)))
        else:
            usable = a.join(F.broadcast(self.shape), key).where(usable_row(F.col("vals"), F.col("k"))).select(*a.columns)
        schema = T.StructType(
            [
                T.StructField(f.name, T.ArrayType(T.IntegerType()) if f.name == "vals" else f.dataType, True)
                for f in usable.schema.fields
            ]
        )
        matrices = self.matrices

        def run(batches):
            return _product_batches(batches, matrices, key)

        return usable.mapInArrow(run, schema)


def multiply_broadcast(a: DataFrame, b_rows: DataFrame, key: str | None) -> DataFrame:
    """Multiply each usable row of `a` by a small right operand, without shuffling `a`.

    `b_rows` holds valid operands as distinct rows (key, row_idx, vals, k, c);
    their total size must already be checked against the broadcast limit.  The
    operands are shipped once as a broadcast variable and every Arrow batch of
    `a` is multiplied with NumPy (exactly modulo 2^32, see `product32`).  Rows of `a` without exactly k non-null values are
    dropped.  Returns `a`'s columns with ``vals`` replaced by the product.
    """
    return PreparedOperands(b_rows, key).multiply(a)


def _tile_products(batches):
    """mapInArrow body over sorted slices (key, it, ct, kt, side, rid, part): one row (key, ct, rid, p) per left row.

    An output tile (key, it, ct) adds up the products of all its k tiles here,
    so only finished values leave the task.
    """
    import pyarrow as pa

    for (key, _, ct), tile in groupby(runs(batches, 5), lambda run: tuple(run.column(i)[0] for i in range(3))):
        total, rids = 0, []
        for _, slices in groupby(tile, lambda run: run.column(3)[0]):
            slices = list(slices)
            left = [run for run in slices if run.column(4)[0].as_py() == 0]
            if not left:
                break
            rids = [run.column(5) for run in left]
            right = [run.column(6) for run in slices if run.column(4)[0].as_py() == 1]
            total = (total + product32(stacked([run.column(6) for run in left]), stacked(right))) & MASK32
        if rids:
            count, width = total.shape
            values = pa.array(signed32(total).ravel(), pa.int32())
            product = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * width, pa.int32()), values)
            columns = [pa.array([v.as_py()] * count, v.type) for v in (key, ct)]
            yield pa.RecordBatch.from_arrays([*columns, pa.concat_arrays(rids), product], names=["key", "ct", "rid", "p"])


def _cdiv(x: Column, t: int) -> Column:
    return F.floor((x + F.lit(t - 1)) / F.lit(t)).cast("int")


def multiply_tiled(
    a: DataFrame, b_rows: DataFrame, key: str, tile: int = DEFAULT_TILE, carry: list[str] | None = None
) -> DataFrame:
    """Tiled product for operands too large to gather.

    `a` is (key, carry..., row_idx, vals) with any rows; `b_rows` is the valid
    right operands as distinct rows (key, row_idx, vals, k, c).  Each usable `a`
    row (exactly k non-null values) gives one output row (key, carry...,
    row_idx, vals); identical repeated rows are multiplied once and repeated
    afterwards.
    """
    t = int(tile)
    carry = list(carry or [])
    shape = b_rows.select(key, "k", "c").dropDuplicates([key])
    sizes = a.groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    tiles = [_cdiv(F.col(count), t).alias(name) for count, name in (("m", "nit"), ("k", "nkt"), ("c", "nct"))]
    ensure_checkpoint_dir(a.sparkSession)
    grid = if_small(shape.join(sizes, key).select(key, "k", *tiles).checkpoint())
    # Identical rows give identical products: multiply each once.
    usable = a.select(key, *carry, "row_idx", "vals").join(grid, key).where(usable_row(F.col("vals"), F.col("k")))
    a_rows = usable.groupBy(key, *carry, "row_idx", "vals", "nit", "nkt", "nct").agg(F.count(F.lit(1)).alias("mult"))
    a_rows = a_rows.withColumn("h1", F.xxhash64("vals")).withColumn("h2", F.hash("vals"))

    def cut(count: Column) -> Column:
        """A row's values in `count` slices of at most t."""
        return F.posexplode(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice("vals", i * t + 1, F.lit(t))))

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    # Left rows are hashed into row groups and go to all column tiles; right rows go to all row groups.
    group = F.pmod(F.col("h1"), F.col("nit").cast("bigint")).cast("int")
    rid = F.struct("row_idx", "h1", "h2", "mult", *carry)
    left = a_rows.select(key, group.alias("it"), "nct", rid.alias("rid"), cut(F.col("nkt")).alias("kt", "part"))
    left = left.select(key, "it", each(F.col("nct")).alias("ct"), "kt", F.lit(0).alias("side"), "rid", "part", F.lit(0).cast("bigint").alias("row"))
    right = b_rows.select(key, "row_idx", "vals").join(grid, key).select(
        key, "nit", F.floor(F.col("row_idx") / t).cast("int").alias("kt"), F.col("row_idx").cast("bigint").alias("row"), cut(F.col("nct")).alias("ct", "part")
    )
    no_rid = F.lit(None).cast(left.schema["rid"].dataType)
    right = right.select(key, each(F.col("nit")).alias("it"), "ct", "kt", F.lit(1).alias("side"), no_rid.alias("rid"), "part", "row")

    slices = left.unionByName(right).repartition(key, "it", "ct").sortWithinPartitions(key, "it", "ct", "kt", "side", "rid", "row")
    schema = T.StructType(
        [
            T.StructField("key", slices.schema[key].dataType),
            T.StructField("ct", T.IntegerType()),
            T.StructField("rid", slices.schema["rid"].dataType),
            T.StructField("p", T.ArrayType(T.IntegerType())),
        ]
    )
    tiles = slices.drop("row").mapInArrow(_tile_products, schema).withColumnRenamed("key", key)
    rows = tiles.groupBy(key, "rid").agg(F.sort_array(F.collect_list(F.struct("ct", "p"))).alias("_t"))
    rows = rows.select(
        key,
        *[F.col(f"rid.{c}").alias(c) for c in carry],
        F.col("rid.row_idx").alias("row_idx"),
        F.col("rid.mult").alias("mult"),
        F.flatten(F.transform("_t", lambda e: e["p"])).alias("vals"),
    )
    # Copies are re-expanded in chunks of at most COPY_CHUNK, spread over tasks,
    # so a row repeated a huge number of times never becomes one huge array.
    chunks = rows.select(
        key, *carry, "row_idx", "vals", "mult",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("mult") - 1) / COPY_CHUNK))).alias("_chunk"),
    ).repartition(key, "row_idx", "_chunk")
    size = F.least(F.lit(COPY_CHUNK).cast("bigint"), F.col("mult") - F.col("_chunk") * COPY_CHUNK)
    return chunks.select(key, *carry, "row_idx", F.explode(F.array_repeat(F.col("vals"), size.cast("int"))).alias("vals"))


def multiply(
    a: DataFrame,
    b_rows: DataFrame,
    key: str,
    tile: int = DEFAULT_TILE,
    limit_bytes: int | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Multiply `a` (key, carry..., row_idx, vals) by valid right operands `b_rows`.

    Uses the broadcast product when all right operands together fit
    `limit_bytes` (default: the session's broadcast threshold), else the tiled
    product.  Returns (key, carry..., row_idx, vals) for every usable row of `a`.
    """
    return multiplier(b_rows, key, tile, limit_bytes)(a, list(carry or []))


def multiplier(
    b_rows: DataFrame, key: str, tile: int = DEFAULT_TILE, limit_bytes: int | None = None
) -> Callable[[DataFrame, list[str]], DataFrame]:
    """`multiply` with fixed right operands, as a function of (a, carry).

    The operands are measured once, and gathered once if they fit, however
    often the function is called, for example in every micro-batch.
    """
    limit = broadcast_limit_bytes(b_rows.sparkSession) if limit_bytes is None else limit_bytes
    if operand_bytes(b_rows) <= limit:
        prepared = PreparedOperands(b_rows, key)
        return lambda a, carry: prepared.multiply(a.select(key, *carry, "row_idx", "vals"))
    return lambda a, carry: multiply_tiled(a.select(key, *carry, "row_idx", "vals"), b_rows, key, tile, carry)


def matrix_power(
    m_rows: DataFrame, exponents: DataFrame, key: str, tile: int = DEFAULT_TILE, limit_bytes: int | None = None
) -> DataFrame:
    """M^n per key with 32-bit wraparound.

    `m_rows` holds valid square matrices (key, row_idx, vals, k, c) with k = c;
    `exponents` is (key, n) with n >= 1.  Returns (key, row_idx, vals).

    Binary exponentiation by distributed products of all keys at once, cutting
    lineage with a reliable checkpoint after each one.
    """
    spark = m_rows.sparkSession
    ensure_checkpoint_dir(spark)
    max_n = exponents.agg(F.max("n")).first()[0]
    if max_n is None:
        return m_rows.select(key, "row_idx", "vals").limit(0)
    exps = exponents.select(key, F.col("n").cast("bigint").alias("n"))
    base = m_rows.join(exps.select(key), key, "left_semi").select(key, "row_idx", "vals", "k", "c")
    base = base.checkpoint()
    result = None
    bits = int(max_n).bit_length()
    for b in range(bits):
        selected = exps.where(F.shiftright("n", b).bitwiseAND(F.lit(1)) == 1).select(key)
        base_sel = base.join(selected, key, "left_semi")
        if result is None:
            result = base_sel
        else:
            have = result.select(key).distinct()
            times = multiply(result.join(selected, key, "left_semi"), base_sel, key, tile, limit_bytes)
            times = times.withColumns({"k": F.size("vals"), "c": F.size("vals")})
            first = base_sel.join(have, key, "left_anti")
            keep = result.join(selected, key, "left_anti")
            result = keep.unionByName(times.select(*keep.columns)).unionByName(first.select(*keep.columns))
        result = result.checkpoint()
        if b + 1 < bits:
            remaining = exps.where(F.shiftright("n", b + 1) > 0).select(key)
            sq_in = base.join(remaining, key, "left_semi")
            squared = multiply(sq_in, sq_in, key, tile, limit_bytes).withColumns({"k": F.size("vals"), "c": F.size("vals")})
            base = squared.select(key, "row_idx", "vals", "k", "c").checkpoint()
    return result.select(key, "row_idx", "vals")
