"""Shards of near-equal bytes that never separate equal texts.

Texts are dealt by their hash into a fixed number of ordered atoms; equal texts always share one. The smallest
shard capacity for which the atoms, in order, fit into the shards is found by binary search with a greedy check,
and the atoms are cut into that many contiguous runs. Only the atoms' total sizes reach the driver, and their number
does not depend on the data.

Defined results: a null text counts as an empty one. Rows with equal or null ids get slots of their own. An empty
table gives an empty result. Columns other than the id and the text are ignored by ``shard_plan`` and pass through
``assign_shards``; a column already named ``shard`` is replaced there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.session import stored

ATOMS = 1 << 16
ROW_BYTES = 8  # what a row takes besides its text
CHUNKS = 1024  # parts in which a shard's rows are numbered


def _text(text_column: str) -> Column:
    return F.coalesce(F.col(text_column), F.lit(""))


def _atom(text_column: str) -> Column:
    return F.pmod(F.xxhash64(_text(text_column)), F.lit(ATOMS)).cast("int")


def _size(text_column: str) -> Column:
    return F.octet_length(_text(text_column)).cast("long") + ROW_BYTES


def minimax_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """Where each shard but the first begins, so that the largest of the contiguous shards is as small as it can be.

    The capacity is the smallest for which filling shard after shard uses no more than ``n_shards``. Within that
    capacity each cut lies as near as possible to an even share of what is left, so one huge group does not leave
    other shards empty.
    """
    sums = [0, *accumulate(sizes)]
    total = sums[-1]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(n_shards):
            at = bisect_right(sums, sums[at] + capacity) - 1
        return sums[at] == total

    low, high = max(max(sizes, default=0), -(-total // n_shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    earliest = [len(sizes)]  # where the last 0, 1, 2, ... shards may begin at the earliest
    for _ in range(n_shards):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(n_shards - 1, 0, -1):
        goal = sums[at] + (total - sums[at]) / (left + 1)
        after = bisect_left(sums, goal)
        near = after - 1 if after and goal - sums[after - 1] < sums[min(after, len(sizes))] - goal else after
        at = max(at, earliest[left], min(near, bisect_right(sums, sums[at] + low) - 1))
        cuts.append(at)
    return cuts


def _cuts(narrow: DataFrame, n_shards: int) -> list[int]:
    sizes = [0] * ATOMS
    for row in narrow.groupBy("atom").agg(F.sum("size").alias("size")).collect():
        sizes[row["atom"]] = row["size"]
    return minimax_cuts(sizes, n_shards)


def _shard(atom: Column, cuts: list[int]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= atom)) if cuts else F.lit(0)


def shard_plan(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, size, checksum of the text, shard, and its place in the shard without gaps."""
    narrow = stored(docs.select(
        F.col(id_column), _size(text_column).alias("size"), F.crc32(_text(text_column)).alias("text_crc32"),
        _atom(text_column).alias("atom"),
        F.pmod(F.xxhash64(id_column, text_column), F.lit(CHUNKS)).cast("int").alias("chunk")), "shard-sizes")
    placed = narrow.withColumn("shard", _shard(F.col("atom"), _cuts(narrow, n_shards)))
    before = (placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
              .select("shard", "chunk", (F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n"))
                      .alias("before")))
    in_chunk = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(id_column, "text_crc32"))
    return (placed.withColumn("place", in_chunk).join(before, ["shard", "chunk"])
            .select(id_column, "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def assign_shards(docs: DataFrame, n_shards: int, text_column: str = "text") -> DataFrame:
    """The documents with all their columns and their ``shard``, without a shuffle of the texts."""
    cuts = _cuts(docs.select(_size(text_column).alias("size"), _atom(text_column).alias("atom")), n_shards)
    return docs.withColumn("shard", _shard(_atom(text_column), cuts))


def document_shards(spark: SparkSession, store: str, n_shards: int = 24) -> DataFrame:
    """All ``documents`` in shards of near-equal bytes; the shards depend on sizes, so ``grown_shard`` is null."""
    plan = shard_plan(spark.read.parquet(f"{store}/documents.parquet"), n_shards)
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
