"""Mix sources to target weights by weighted sampling without replacement.

A source's target is met by whole passes over its documents first, then by a part of them: every document draws an
exponential key divided by its quality weight (Efraimidis and Spirakis), and documents are taken in key order until
their words fill what is left of the target. Finding that point needs sums per range of keys, then the order
within one range only, so no task ever sorts a whole source. One further document whose size best matches the
remaining gap closes it.

Defined results: a null source is a source of its own, ordered last. A null or empty text has size 0 and is taken
along at no cost. Keys come from the id and the text, so reruns agree, and identical rows are taken or left together.
Columns other than id, text and source are ignored by ``mix_plan`` and pass through ``mixed_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>!]"
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5   # words of the mix for each word of the input
MOST_PASSES = 2.0   # words taken from a source for each word it has
RANGES = 4096       # ranges of keys in which words are summed


def _size(text_column: str) -> Column:
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(size: Column, text_column: str) -> Column:
    """From 1 (mostly symbols) to 2 (none)."""
    symbols = F.coalesce(F.regexp_count(text_column, F.lit(SYMBOL)), F.lit(0))
    return F.lit(1.0) + size / F.greatest(size + 4 * symbols, F.lit(1))


def _key(id_column: str, text_column: str, weight: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(id_column, text_column), 11) + 1) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` has one row per source with ``source_size``; adds ``target``.

    All sources are filled to the same level of words per weight, except that none rises above its cap. With the
    sources in the order in which they reach their caps, the level is the one at which the first uncapped source stands.
    """
    every = Window.partitionBy()
    by_cap = Window.orderBy("full_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    ranked = (sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", weights[(F.col("rank") - 1) % len(SOURCE_WEIGHTS)])
              .withColumn("cap", F.col("source_size") * MOST_PASSES)
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    left = TOTAL_SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    return (ranked.withColumn("level", left / weight_left)
            .select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target")))


def _plan_sources(keyed: DataFrame) -> DataFrame:
    """For each source: its size, target, number of whole passes, the last key taken, and the key that closes the gap."""
    keyed = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
    sums = stored(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = (source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    targets = stored(targets, "mix-targets")
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    cut = (sums.withColumn("so_far", so_far).withColumnRenamed("source", "s")
           .join(targets, F.col("s").eqNullSafe(F.col("source")))
           .where((F.col("so_far") > F.col("rest")) & (F.col("so_far") - F.col("words") <= F.col("rest")))
           .select("s", F.col("range").alias("cut_range"), (F.col("rest") - F.col("so_far") + F.col("words")).alias("room")))
    cut = stored(cut, "mix-cuts")
    mine = F.col("source").eqNullSafe(F.col("s"))
    in_order = Window.partitionBy("source").orderBy("key")
    last = (keyed.join(F.broadcast(cut), mine & (F.col("range") == F.col("cut_range")))
            .withColumn("filled", F.sum("size").over(in_order))
            .groupBy("s").agg(
                F.max(F.when(F.col("filled") <= F.col("room"), F.col("key"))).alias("last_key"),
                F.min("room").alias("room"), F.min("cut_range").alias("cut_range"),
                F.coalesce(F.max(F.when(F.col("filled") <= F.col("room"), F.col("filled"))), F.lit(0)).alias("filled")))
    last = stored(last.select("s", F.coalesce("last_key", -F.log(1 - F.col("cut_range") / RANGES)).alias("last_key"),
                              (F.col("room") - F.col("filled")).alias("gap")), "mix-last")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (keyed.join(F.broadcast(last), mine & (F.col("key") > F.col("last_key")) & (off < F.col("gap")))
               .groupBy("s").agg(F.min_by("key", F.struct(off, F.col("key"))).alias("closing_key")))
    return stored(targets.join(last, mine, "left").drop("s").join(closing, mine, "left")
                  .select("source", "source_size", "target", "passes", "last_key", "closing_key"), "mix-sources")


def _copies(key: Column) -> Column:
    taken = (key <= F.col("last_key")) | (key == F.col("closing_key"))
    return F.col("passes") + F.coalesce(taken, F.lit(False)).cast("long")


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """One row per document: id, size in words, its source's size and target, and how many copies the mix takes."""
    sized = docs.select(id_column, F.col(source_column).alias("source"), text_column, _size(text_column).alias("size"))
    keyed = stored(sized.select(id_column, "source", "size",
                                _key(id_column, text_column, quality_weight(F.col("size"), text_column)).alias("key")),
                   "mix-keys")
    sources = _plan_sources(keyed).withColumnRenamed("source", "s")
    return (keyed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("s")))
            .select(id_column, "size", "source_size", "target", _copies(F.col("key")).alias("copies")))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, with its own columns."""
    keep = docs.columns
    key = _key(id_column, text_column, quality_weight(_size(text_column), text_column))
    docs = docs.withColumn("_mix_key", key)  # a column, so that the words of each text are counted once below
    keyed = stored(docs.select(F.col(source_column).alias("source"), _size(text_column).alias("size"),
                               F.col("_mix_key").alias("key")), "mix-keys")
    plan = F.struct("passes", "last_key", "closing_key")
    sources = _plan_sources(keyed).select(F.col("source").alias("_mix_source"), plan.alias("_mix"))
    taken = (F.col("_mix_key") <= F.col("_mix.last_key")) | (F.col("_mix_key") == F.col("_mix.closing_key"))
    copies = F.col("_mix.passes") + F.coalesce(taken, F.lit(False)).cast("long")
    return (docs.join(F.broadcast(sources), docs[source_column].eqNullSafe(F.col("_mix_source")))
            .select(*keep, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))).alias("_mix_copy"))
            .select(*keep))


def document_mix(spark: SparkSession, store: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes, repeats counted."""
    return (mix_plan(spark.read.parquet(f"{store}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
