"""Sharding that preserves the corpus's source mix, using proportional stratified interleaving.

Each source's rows are shuffled with a seed and spaced evenly over [0, 1) by rank. Sorting all rows by that
fraction interleaves the sources in proportion to their sizes, so any contiguous range, such as a shard or a
training batch within one, has the same source mix as the full corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from legwork.llm.corpus import ROW_COLUMN, doc_id, seeded_fraction, unpack_row, pack_row
from legwork.llm.offsets import with_offsets


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, stratum: str = "source"
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based position within the shard.

    Shard row counts differ by at most one. Rows with a null ``stratum`` form their own stratum. Duplicate
    rows and rows with a null id each get a slot, and ties are broken by a content hash, so the result does
    not depend on how the input is partitioned.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    rows = docs.select(
        pack_row(),
        col(stratum).alias("stratum"),
        seeded_fraction(seed, doc_id()).alias("lot"),
    )
    rows = rows.withColumn("content", xxhash64(col(ROW_COLUMN).cast("string")))
    ranked = with_offsets(rows, ["stratum"], ["lot", "content"], lit(1))
    # Shift each stratum by its own seeded offset. Otherwise all small strata would cluster mid-way through the order.
    fraction = (col("offset") + seeded_fraction(seed, "stratum")) / col("total")
    fractional_ranks = ranked.select(ROW_COLUMN, "stratum", fraction.alias("fraction"))
    interleaved = with_offsets(fractional_ranks, [], ["fraction", "stratum"], lit(1))
    sharded = interleaved.withColumn("shard", expr(f"offset * {shards} div total"))
    slot = expr(f"offset - (shard * total + {shards - 1}) div {shards}")
    return unpack_row(sharded, shard=col("shard").cast("int"), slot=slot)


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, stratum: str = "source"
) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot. A large shard is written by many tasks."""
    assign_shards(docs, shards, seed, stratum).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
