"""How filters interact: what each removes in every order, what it adds to the others, and its fair share of removals.

Five filters are tested once for every document. The first four read only its own text; the fifth fails a text that some
document with a smaller id holds too, found by a semi join of the table with itself. All later figures come from counts
of failure combinations (at most 32 for each part of the corpus), so an order costs nothing to add.

Defined results: a null text is empty, and a null part is the empty string. A row without an id is never a later copy and
makes no other row one. Rows that share an id are judged one by one. Documents without a label are neither good nor toxic;
of several labels of one id, the highest values count. Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.session import stored

FILTERS = "ABCDE"  # few words, few distinct words, upper case, symbols, copies of earlier texts
COPY_BIT = 1 << FILTERS.index("E")
COPIES_PER_TASK = 1000  # texts of one group of copies that are compared in one task


def own_failures(text: Column) -> Column:
    """The failure bits of the filters that read nothing but the text itself."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    upper = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    # The transform names the words, so that they are split once.
    return F.transform(F.array(words), lambda words: (
        F.when(F.size(words) < 50, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(words)) < 65 * F.size(words), 2).otherwise(0)
        + F.when(100 * upper > 5 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)))[0]


def later_copies(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """``id`` and ``hash`` of the rows of ``docs`` (id, text) whose text also belongs to a smaller id.

    ``ledger`` has the same ids with the hashes of their texts; only texts whose hash occurs under several ids are moved."""
    groups = (ledger.where("id IS NOT NULL").groupBy("hash")
              .agg(F.min("id").alias("least"), F.max("id").alias("greatest"), F.count("*").alias("copies"))
              .where("least < greatest"))
    # Very large groups are dealt over several tasks, each with a copy of the group's first texts.
    tasks = F.ceil(F.col("copies") / COPIES_PER_TASK).cast("int")
    suspects = stored(ledger.select("id", "hash").join(groups.select("hash", tasks.alias("tasks")), "hash").distinct(),
                      "repeated-hashes")
    # Merged at every size: the texts are moved once, and a growing table of suspects is never broadcast.
    texts = stored(docs.join(suspects.hint("merge"), "id").where(F.xxhash64("text") == F.col("hash")), "repeated-texts")
    later = texts.withColumn("task", F.pmod(F.xxhash64("id"), F.col("tasks")).cast("int"))
    first = (texts.groupBy("hash", "text", "tasks").agg(F.min("id").alias("first"))
             .select("hash", "text", "first", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")))
    same = [later[name] == first[name] for name in ("hash", "task", "text")]
    return later.join(first, [*same, first["first"] < later["id"]], "left_semi").select("id", "hash").distinct()


def failure_combinations(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         part_column: str = "source") -> DataFrame:
    """``part``, ``failed`` (bits in order of FILTERS), and how many documents, good and toxic ones fail exactly these."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"))
    ledger = stored(texts.select("id", "part", F.xxhash64("text").alias("hash"), own_failures(F.col("text")).alias("failed")),
                    "filter-failures")
    copies = later_copies(texts.select("id", "text"), ledger)
    marks = (ledger.groupBy("id", "hash", "part", "failed").agg(F.count("*").alias("n"))
             .unionByName(copies.select("id", "hash", F.lit(COPY_BIT).alias("failed")), allowMissingColumns=True))
    # All failures of an id and text meet in one group: the own ones of each part it stands in, and the copy mark.
    rows = marks.groupBy("id", "hash").agg(
        F.max(F.when(F.col("part").isNull(), COPY_BIT).otherwise(0)).alias("copy"),
        F.collect_list(F.when(F.col("part").isNotNull(), F.struct("part", "failed", "n"))).alias("own"))
    quality = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    return (rows.join(quality, "id", "left").select("copy", "good", "toxic", F.inline("own"))
            .groupBy("part", F.col("failed").bitwiseOR(F.col("copy")).alias("failed"))
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")))


def filter_orders(combinations: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, with the documents kept, removed, redundant and lost there."""
    spark = combinations.sparkSession
    steps = [("".join(order), k + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:k]))
             for order in permutations(FILTERS) for k, letter in enumerate(order)]
    orders = spark.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    states = F.array(*(F.struct(F.lit(own).alias("own"), F.lit(earlier).alias("earlier"))
                       for own, earlier in sorted({step[2:] for step in steps})))
    failed, own, earlier = F.col("failed"), F.col("own"), F.col("earlier")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    # A document that fails k filters is removed by each of them in 120 / k of the 120 orders.
    share = (F.lit(120) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    figures = combinations.select("*", F.inline(states)).groupBy("part", "own", "earlier").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(failed == own).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share).otherwise(0)).alias("shapley"))
    return figures.join(orders, ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, store: str) -> DataFrame:
    """The interaction of the five filters on all ``documents``, by source."""
    docs, labels = (spark.read.parquet(f"{store}/{name}.parquet") for name in ("documents", "labels"))
    return filter_orders(failure_combinations(docs, labels))
