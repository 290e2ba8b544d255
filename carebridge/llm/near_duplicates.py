"""Near-duplicate documents: a join on the Jaccard similarity of word five-grams.

Candidates come from a MinHash LSH forest. Each tree of the forest is a prefix trie over its own part of the
signatures. Matching starts at whole signatures and shortens the prefixes until a pair at the threshold shares one in
some tree with the target probability. All sets of a small node of the trie are compared with each other. Those of a large
one are first compared with two hubs, one of which is the set that meets most others in the forest. Each candidate pair is
then verified on the whole shingle sets, and links are followed to classes.

That settles most large nodes, such as a text with its edited copies. Where one still holds several classes, as when many
families of texts share a template, sets of different classes are joined exactly. Each set's shingles are parted into those of
the hub and others. Two sets at the threshold share one of their rarest other shingles, or have enough of the hub's for their
sizes, so only such pairs are compared. Within a class all pairs are then counted in blocks, so no link between two members of
a class is missed.

Documents with equal shingle sets are one entry throughout, however many they are.

Defined results: a text of fewer than five words has one shingle, all its words; a text without words (null or empty)
is in a class of its own, as is a row without an id. Rows that share an id are taken for copies of one document.
Columns other than the id and the text are ignored by ``near_duplicate_links`` and pass through ``first_of_each_class``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.llm.words import U64, TextBlock, mix, repeats, text_blocks, window_hashes
from carebridge.operators.components import connected_components
from carebridge.session import stored

WINDOW = 5
THRESHOLD = 0.8
TREES, DEPTH = 20, 8
TARGET_RECALL = 0.9995
SMALL_NODE = 16    # sets up to which all pairs of a node are candidates
COUNT_BLOCK = 256  # sets of a class that are compared with as many others at a time
_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(0, 1 << 63, TREES * DEPTH, dtype=U64) * U64(2) + U64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, TREES * DEPTH, dtype=U64)


def prefix_length(threshold: float = THRESHOLD, target: float = TARGET_RECALL) -> int:
    """The longest prefix that a pair at the threshold shares in some tree with the target probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < target:
        length -= 1
    return length


def distinct_shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of the block's texts, and the text of each, in order of texts."""
    words, doc = block.word_hashes(), block.doc
    shingles, at = window_hashes(words, doc, WINDOW)
    shingle_doc = doc[at]
    bounds = block.word_bounds()
    n_words = np.diff(bounds)
    for i in np.flatnonzero((n_words > 0) & (n_words < WINDOW)):
        whole = window_hashes(words[bounds[i]:bounds[i + 1]], np.zeros(n_words[i], int), int(n_words[i]))[0]
        k = np.searchsorted(shingle_doc, i)
        shingles, shingle_doc = np.insert(shingles, k, whole), np.insert(shingle_doc, k, i)
    once = np.ones(len(shingles), bool)
    once[repeats(shingle_doc, shingles)] = False
    return shingles[once], shingle_doc[once]


def set_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each shingle set; equal sets have equal numbers."""
    return mix(np.add.reduceat(mix(shingles ^ _OFFSETS[0]), starts)).view(np.int64)


def trie_nodes(shingles: np.ndarray, starts: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """The nodes that each set passes in every tree at the given prefix lengths, one row per set."""
    nodes = np.empty((len(starts), TREES, len(lengths)), np.int64)
    for tree in range(TREES):
        prefix = np.full(len(starts), tree, U64)
        for k in range(DEPTH):
            n = tree * DEPTH + k
            prefix = mix(prefix * _FACTORS[0] + np.minimum.reduceat((shingles ^ _OFFSETS[n]) * _FACTORS[n], starts))
            if k + 1 in lengths:
                nodes[:, tree, lengths.index(k + 1)] = prefix.view(np.int64)
    return nodes.reshape(len(starts), -1)


def _sets(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, ``set`` (null without words) and ``nodes`` of each document."""
    lengths = tuple(sorted({prefix_length(), DEPTH}))
    id_type = docs.schema[id_column].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                shingles, doc = distinct_shingles(block)
                rows, starts = np.unique(doc, return_index=True)
                if not len(rows):
                    continue
                nodes = trie_nodes(shingles, starts, lengths)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * nodes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + block.first_row)), pa.array(set_keys(shingles, starts)),
                     pa.ListArray.from_arrays(offsets, pa.array(nodes.ravel()))], ["id", "set", "nodes"])

    return (docs.select(id_column, text_column).where(F.col(id_column).isNotNull())
            .mapInArrow(hashed, f"id {id_type}, set long, nodes array<long>"))


def _candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of sets, a < b, that share a node of the forest, and the members of large nodes, which meet hubs only, by hub."""
    members = sets.select("set", F.explode("nodes").alias("node"))
    nodes = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(nodes, "node"), "shared-nodes")
    large = shared.where(F.col("n") > SMALL_NODE)
    # The text that edited copies come from meets more of them in the forest than any of the copies does.
    met = large.groupBy("set").agg(F.sum("n").alias("met"))
    hubs = stored(large.join(met, "set").groupBy("node").agg(
        F.array_distinct(F.array(F.max_by("set", F.struct("met", "set")), F.min("set"))).alias("hubs")), "hubs")
    with_hub = (large.join(hubs, "node").select("set", F.explode("hubs").alias("hub")).where(F.col("set") != F.col("hub"))
                .select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")))
    small = (shared.where(F.col("n") <= SMALL_NODE).groupBy("node")
             .agg(F.sort_array(F.collect_set("set")).alias("own")).select("own").distinct()
             .select("own", F.posexplode("own").alias("place", "a"))
             .select("a", F.explode(F.slice("own", F.col("place") + 2, SMALL_NODE)).alias("b")))
    groups = large.join(hubs, "node").select(F.col("hubs")[0].alias("hub"), "set").distinct()
    return with_hub.unionByName(small).distinct(), groups


def _shingle_sets(docs: DataFrame, wanted: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``set``, its sorted ``shingles`` and its ``first`` document, from which they are read, for the wanted sets."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                shingles, doc = distinct_shingles(block)
                rows, starts = np.unique(doc, return_index=True)
                if not len(rows):
                    continue
                parts = [np.sort(part).tobytes() for part in np.split(shingles, starts[1:])]
                # Rows that share an id may hold other texts than the wanted one.
                wanted_text = set_keys(shingles, starts) == batch.column(0).to_numpy()[rows + block.first_row]
                rows = pa.array(rows + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(parts, pa.binary())],
                    ["set", "first", "shingles"]).filter(pa.array(wanted_text))

    texts = docs.select(F.col(id_column).alias("first"), F.col(text_column).alias("text")).join(wanted, "first")
    return texts.select("set", "text", "first").mapInArrow(gather, f"set long, first {id_type}, shingles binary")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays without repeats."""
    both = np.sort(np.concatenate((a, b)), kind="stable")
    common = np.count_nonzero(both[1:] == both[:-1])
    return common / (len(both) - common)


def _verified(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """The first documents of the pairs whose sets are similar enough."""
    id_type = shingle_sets.schema["first"].dataType.simpleString()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            similar = [similarity(np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)) >= THRESHOLD
                       for x, y in zip(left, right, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    def side(name: str) -> DataFrame:
        return shingle_sets.select(F.col("set").alias(name), F.col("first").alias(f"first_{name}"),
                                   F.col("shingles").alias(f"of_{name}"))

    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"), "of_a", "of_b")
            .mapInArrow(verify, f"a {id_type}, b {id_type}"))


def _classes(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(id, set) of documents; (set, first, copies, class_id) of sets; and the shingles of the sets that have candidates.

    ``class_id`` is the smallest id among all sets that links connect, or null for a set without links."""
    hashed = stored(_sets(docs, id_column, text_column), "sets")
    sets = stored(hashed.groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                            F.any_value("nodes").alias("nodes")), "distinct-sets")
    candidates, groups = _candidates(sets)
    pairs = stored(candidates, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "first"), "set")
    shingle_sets = stored(_shingle_sets(docs, wanted, id_column, text_column), "shingles")
    linked = connected_components(_verified(pairs, shingle_sets)).toDF("first", "class_id")
    classes = stored(sets.drop("nodes").join(linked, "first", "left"), "classes")
    joined = stored(_links_between_classes(groups, classes, shingle_sets), "links-between-classes")
    if not joined.isEmpty():
        merged = connected_components(joined).toDF("own", "merged")
        classes = stored(classes.withColumn("own", F.coalesce("class_id", "first")).join(merged, "own", "left")
                         .withColumn("class_id", F.coalesce("merged", "class_id")).drop("own", "merged"), "merged-classes")
    return hashed.select("id", "set"), classes, shingle_sets


def _beside_hubs(groups: DataFrame, classes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Each set that shares a large node with one of another class, beside the node's hub: its size, how many shingles it
    has in common with the hub, and its ``other`` shingles."""
    own = classes.select("set", F.coalesce("class_id", "first").alias("class"))
    members = groups.join(own, "set")
    mixed = (members.groupBy("hub").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
             .select("hub").join(own.toDF("hub", "hub_class"), "hub"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, others = [], []
            for x, y in zip(batch.column(4), batch.column(5), strict=True):
                own, hub = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                sizes.append(len(own))
                others.append(own[hub[np.minimum(np.searchsorted(hub, own), len(hub) - 1)] != own].view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in others]))).astype(np.int32)
            other = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *others])))
            sizes = np.array(sizes, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sizes), pa.array(sizes - np.diff(offsets)), other],
                                             ["hub", "hub_class", "set", "class", "size", "in_hub", "other"])

    class_type = own.schema["class"].dataType.simpleString()
    return (members.join(mixed, "hub").join(shingle_sets.select("set", "shingles"), "set")
            .join(shingle_sets.select(F.col("set").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
            .select("hub", "hub_class", "set", "class", "shingles", "of_hub")
            .mapInArrow(compare, f"hub long, hub_class {class_type}, set long, class {class_type}, size long, in_hub long, "
                                 "other array<long>"))


def _links_between_classes(groups: DataFrame, classes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Pairs of classes, a and b, with similar sets among the members of large nodes.

    Two sets have at most as many of the hub's shingles in common as the one with fewer of them has. So they are similar only if
    both have enough of these for their sizes, or if they share others too."""
    measured = stored(_beside_hubs(groups, classes, shingle_sets), "open-sets")
    spelled = measured.select("hub", "set", "class", F.explode("other").alias("shingle"))
    shared = (spelled.groupBy("hub", "shingle")
              .agg(F.count("*").alias("n"), F.min("class").alias("least"), F.max("class").alias("most"))
              .where("least < most").select("hub", "shingle", "n"))
    found = (spelled.join(shared, ["hub", "shingle"]).groupBy("hub", "set")
             .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found")))
    # Sets of sizes x and y with similarity t share more than t * x shingles, so one of the first x - ceil(t * x) + 1 of each is
    # shared in any order. Here those that no other class has come first, then the rarest, and the hub's last.
    first = F.col("size") - F.ceil(F.col("size") * F.lit(THRESHOLD) - 1e-9) + 1
    leading = (measured.withColumn("n_other", F.size("other")).drop("other").join(found, ["hub", "set"])
               .withColumn("common", F.size("found"))
               .withColumn("taken", (first - (F.col("n_other") - F.col("common"))).cast("int")).where("taken > 0")
               .withColumn("one", F.explode(F.slice("found", F.lit(1), F.col("taken"))))
               .select("hub", F.col("one.shingle").alias("shingle"), "set", "class", "size", "in_hub", "common"))

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.select(*keys, *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c not in keys))

    def enough(common: Column) -> Column:
        return common * F.lit(1 + THRESHOLD) >= (F.col("size_a") + F.col("size_b")) * F.lit(THRESHOLD) - 1e-6

    in_hub = F.least("in_hub_a", "in_hub_b")
    by_others = (side(leading, "a", "hub", "shingle").join(side(leading, "b", "hub", "shingle"), ["hub", "shingle"])
                 .where((F.col("class_a") < F.col("class_b")) & enough(in_hub + F.least("common_a", "common_b"))))
    # One of two classes is not the hub's. Its sets meet those of the sizes that they can be similar to, in steps of 5 %.
    most = F.col("in_hub") * F.lit((1 + THRESHOLD) / THRESHOLD) - F.col("size") + 1e-6
    least = F.col("size") * F.lit(THRESHOLD) - 1e-6
    sized = measured.drop("other").where(most >= least)

    def step(size: Column) -> Column:
        return F.floor(F.log(size) * 20)

    outside = sized.where("class != hub_class").withColumn("step", F.explode(F.sequence(step(least), step(most))))
    by_hub = (side(outside, "a", "hub", "step").join(side(sized.withColumn("step", step(F.col("size"))), "b", "hub", "step"),
                                                     ["hub", "step"])
              .where(((F.col("class_b") == F.col("hub_class_b")) | (F.col("class_a") < F.col("class_b")))
                     & (F.col("class_a") != F.col("class_b")) & enough(in_hub)))
    pairs = (by_others.select("set_a", "set_b").unionByName(by_hub.select("set_a", "set_b"))
             .select(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b")).distinct())
    by_first = classes.select("first", F.coalesce("class_id", "first").alias("class"))
    links = _verified(pairs, shingle_sets)
    for name in "ab":
        links = (links.withColumnRenamed(name, "first").join(by_first, "first")
                 .drop("first").withColumnRenamed("class", name))
    return links.select("a", "b").distinct()


def _linked_copies(classes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """For each set of a class of several sets, how many documents the sets linked to it have."""
    linked = classes.where(F.col("class_id").isNotNull())
    large = stored(linked.groupBy("class_id").agg(F.count("*").alias("n_sets")).where(F.col("n_sets") > COUNT_BLOCK),
                   "large-classes")
    n_blocks = F.coalesce(F.ceil(F.col("n_sets") / COUNT_BLOCK), F.lit(1)).cast("int")
    dealt = (linked.join(large, "class_id", "left").withColumn("n_blocks", n_blocks)
             .withColumn("mine", F.pmod(F.xxhash64("set"), F.col("n_blocks")).cast("int"))
             .select("set", "copies", "class_id", "mine",
                     F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("with"))
             .join(shingle_sets.drop("first"), "set")
             .select("class_id", F.least("mine", "with").alias("i"), F.greatest("mine", "with").alias("j"), "mine",
                     "set", "copies", "shingles"))

    def count(table: pa.Table) -> pa.Table:
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        table = table.take(pa.array(np.unique(table["set"].to_numpy(), return_index=True)[1]))  # repeated rows gave it twice
        sets = [np.frombuffer(x.as_buffer(), U64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        names, code = np.unique(np.concatenate(sets), return_inverse=True)
        copies, mine = table["copies"].to_numpy(), table["mine"].to_numpy()
        found, has = np.zeros(len(sets), np.int64), np.zeros(len(names), bool)
        for k, (start, size) in enumerate(zip(starts, sizes, strict=True)):
            has[code[start:start + size]] = True
            common = np.add.reduceat(has[code].astype(np.int64), starts)
            has[code[start:start + size]] = False
            similar = common >= THRESHOLD * (sizes + size - common)
            similar[k] = False
            found[k] = copies[similar & ((mine != mine[k]) | (i == j))].sum()
        return pa.table({"set": table["set"], "n": found})

    return dealt.groupBy("class_id", "i", "j").applyInArrow(count, "set long, n long").groupBy("set").agg(
        F.sum("n").alias("n"))


def near_duplicate_links(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its class, named by the smallest id in it, and the number of documents similar to it."""
    ids, classes, shingle_sets = _classes(docs, id_column, text_column)
    sets = stored(classes.join(_linked_copies(classes, shingle_sets), "set", "left")
                  .select("set", F.coalesce("class_id", "first").alias("class_id"),
                          (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "class-names")
    compared = ids.join(sets, "set").select(F.col("id").alias(id_column), "class_id", "n_links")
    worded = F.coalesce(text_column, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    alone = (docs.where(F.col(id_column).isNull() | ~worded)
             .select(id_column, F.col(id_column).alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    return compared.unionByName(alone)


def first_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that are similar to one with a smaller id in their class; all columns stay."""
    ids, classes, _ = _classes(docs, id_column, text_column)
    kept = classes.select("set", F.coalesce("class_id", "first").alias("kept"))
    others = ids.join(kept, "set").where(F.col("id") != F.col("kept")).select(F.col("id").alias(id_column))
    return docs.join(others, id_column, "left_anti").select(*docs.columns)


def document_links(spark: SparkSession, store: str) -> DataFrame:
    """The near-duplicate class and number of links of all ``documents``."""
    return near_duplicate_links(spark.read.parquet(f"{store}/documents.parquet"))
