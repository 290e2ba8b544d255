"""Delete passages that a document shares with an earlier one, by aligning the lines of the two.

Every line is known by a hash, and so is every shortest run of consecutive lines with at least ``MIN_WORDS`` words. Any
longer passage consists of such runs. A run that several documents hold points from each later document to the
earliest holder, so a passage found in very many documents gives one pair for each of them, not one for every two.
The lines of each pair are aligned by patience diff: lines that occur once in both texts are matched in order, and
matches grow over equal neighbours. Runs that stand elsewhere in the earlier text, or that either text repeats, have no place
in such an order and are matched by their hash. Common blocks of at least ``MIN_WORDS`` words are deleted from the later
document. The earliest holder keeps its copies.

Defined results: documents are ordered by id. A null or empty text, and a row without an id, stay as they are. Rows that
share an id are copies of one document and lose the same lines. An exact copy of an earlier document keeps no lines of
the common block. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.llm.words import U64, running_total, sequence_hashes, text_blocks
from carebridge.session import stored

MIN_WORDS = 25


def _in_order(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of (earlier, later) places, sorted by the first, that also rises in the second."""
    ends, piles, before = [], [], []
    for k, (_, later) in enumerate(places):
        at = bisect_left(ends, later)
        before.append(piles[at - 1] if at else -1)
        ends[at:at + 1], piles[at:at + 1] = [later], [k]
    chosen, k = [], piles[-1] if piles else -1
    while k >= 0:
        chosen.append(places[k])
        k = before[k]
    return chosen[::-1]


def _shared_length(a: list[int], b: list[int]) -> int:
    """How many lines are equal from the start on."""
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def common_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int, int]]:
    """Aligned runs of equal lines as (start in earlier, start in later, length), by patience diff."""
    blocks, todo = [], [(0, len(earlier), 0, len(later))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        head = _shared_length(earlier[a0:a1], later[b0:b1])
        tail = _shared_length(earlier[a0 + head:a1][::-1], later[b0 + head:b1][::-1])
        blocks += [(a, b, n) for a, b, n in ((a0, b0, head), (a1 - tail, b1 - tail, tail)) if n]
        a0, a1, b0, b1 = a0 + head, a1 - tail, b0 + head, b1 - tail
        in_a, in_b = Counter(earlier[a0:a1]), Counter(later[b0:b1])
        place = {line: k for k, line in enumerate(later[b0:b1], b0) if in_b[line] == 1}
        unique = [(k, place[line]) for k, line in enumerate(earlier[a0:a1], a0) if line in place and in_a[line] == 1]
        for a, b in _in_order(unique):
            if a < a0 or b < b0:
                continue  # an earlier match has grown over it
            start_a, start_b = a, b
            while start_a > a0 and start_b > b0 and earlier[start_a - 1] == later[start_b - 1]:
                start_a, start_b = start_a - 1, start_b - 1
            while a < a1 and b < b1 and earlier[a] == later[b]:
                a, b = a + 1, b + 1
            blocks.append((start_a, start_b, a - start_a))
            if start_a > a0 and start_b > b0:
                todo.append((a0, start_a, b0, start_b))
            a0, b0 = a, b
        if unique and a0 < a1 and b0 < b1:
            todo.append((a0, a1, b0, b1))
    return blocks


def passage_runs(lines: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, line after and hash of the shortest runs of ``MIN_WORDS`` words that start or end at any line.

    Text i has the lines bounds[i]:bounds[i + 1]; a run lies within one text. Runs are sorted by their first line."""
    total, places = running_total(words), np.arange(len(words))
    starts = np.concatenate((places, np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1))
    stops = np.concatenate((np.searchsorted(total, total[:-1] + MIN_WORDS), places + 1))
    whole = (starts >= 0) & (stops <= len(words))
    starts, stops = starts[whole], stops[whole]
    within = stops <= bounds[np.searchsorted(bounds, starts, "right")]
    starts, stops = np.divmod(np.unique(starts[within] * (len(words) + 1) + stops[within]), len(words) + 1)
    return starts, stops, sequence_hashes(lines.view(U64), starts, stops)


def shared_passages(earlier: np.ndarray, earlier_words: np.ndarray, later: np.ndarray,
                    words: np.ndarray) -> list[tuple[int, int, int]]:
    """(First line, line after, words) of the blocks of ``later`` that ``earlier`` holds too."""
    total = running_total(words)
    found = [(start, start + length) for _, start, length in common_blocks(earlier.tolist(), later.tolist())
             if total[start + length] - total[start] >= MIN_WORDS]
    aligned = np.zeros(len(later), bool)
    for start, stop in found:
        aligned[start:stop] = True
    _, _, known = passage_runs(earlier, earlier_words, np.array([0, len(earlier)]))
    starts, stops, runs = passage_runs(later, words, np.array([0, len(later)]))
    left = np.isin(runs, known) & (np.diff(running_total(aligned)[np.stack((starts, stops))], axis=0)[0] < stops - starts)
    others = []
    for start, stop in zip(starts[left].tolist(), stops[left].tolist(), strict=True):
        if others and start < others[-1][1]:
            start, stop = others[-1][0], max(stop, others.pop()[1])
        others.append((start, stop))
    return [(start, stop, int(total[stop] - total[start])) for start, stop in found + others]


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each document its lines with a word: their hashes, numbers of words, and places in the text."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, doc = block.lines()
                words = np.searchsorted(block.starts, ends) - np.searchsorted(block.starts, starts)
                breaks = np.flatnonzero(block.data == 10)
                place = np.searchsorted(breaks, starts) - np.searchsorted(breaks, block.bounds[doc])
                offsets = pa.array(np.searchsorted(doc, np.arange(block.n_docs + 1)).astype(np.int32))
                columns = (block.range_hashes(starts, ends).view(np.int64), words.astype(np.int32), place.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.n_docs),
                     *(pa.ListArray.from_arrays(offsets, pa.array(column)) for column in columns)],
                    ["id", "lines", "words", "places"])

    return (docs.select(id_column, text_column).where(F.col(id_column).isNotNull())
            .mapInArrow(hashed, f"id {id_type}, lines array<long>, words array<int>, places array<int>"))


def _pairs(lines: DataFrame) -> DataFrame:
    """(later, earlier) documents that share a run of which ``earlier`` is the first holder."""
    id_type = lines.schema["id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = running_total(pc.list_value_length(batch.column(1)).to_numpy())
            starts, _, found = passage_runs(*(batch.column(c).flatten().to_numpy() for c in (1, 2)), bounds)
            row = pa.array(np.searchsorted(bounds, starts, "right") - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array(found.view(np.int64))], ["id", "run"])

    held = lines.select("id", "lines", "words").mapInArrow(runs, f"id {id_type}, run long")
    # Stored apart from the lines, so that a run held by very many documents can be split in the join below.
    shared = stored(held.groupBy("run").agg(F.min("id").alias("earlier"), F.max("id").alias("last"))
                    .where("earlier < last"), "shared-runs")
    return (held.join(shared.drop("last"), "run").where(F.col("id") > F.col("earlier"))
            .select(F.col("id").alias("later"), "earlier").distinct())


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The common blocks to delete: id, the ``earlier`` document with the same block, its first and last line, and words.

    Lines are counted from 0 in the text of the later document."""
    lines = stored(_lines(docs, id_column, text_column), "lines")
    pairs = stored(_pairs(lines), "line-pairs")
    mine = lines.select(F.col("id").alias("later"), "lines", "words", "places")
    theirs = lines.select(F.col("id").alias("earlier"), F.col("lines").alias("other_lines"),
                          F.col("words").alias("other_words"))
    id_type = lines.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                earlier, earlier_words, later, words, places = (
                    batch.column(c)[k].values.to_numpy() for c in range(2, 7))
                found += [(k, places[start], places[stop - 1], n)
                          for start, stop, n in shared_passages(earlier, earlier_words, later, words)]
            row, first, last, n = (pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else [[]] * 4))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), first, last, n],
                                             [id_column, "earlier", "first_line", "last_line", "n_words"])

    return (pairs.join(mine, "later").join(theirs, "earlier")
            .select("later", "earlier", "other_lines", "other_words", "lines", "words", "places")
            .mapInArrow(align, f"`{id_column}` {id_type}, earlier {id_type}, first_line long, last_line long, n_words long"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, the number of lines deleted, and the remaining text."""
    blocks = (repeated_passages(docs, id_column, text_column).groupBy(id_column)
              .agg(F.collect_set(F.struct("first_line", "last_line")).alias("_blocks")))
    kept = F.filter(F.split("_text", "\n"), lambda _, place: ~F.exists(
        "_blocks", lambda block: place.between(block["first_line"], block["last_line"])))
    n_removed = F.size(F.split("_text", "\n")) - F.size("_kept")
    changed = F.col("_blocks").isNotNull()
    return (docs.select(id_column, F.col(text_column).alias("_text")).join(blocks, id_column, "left")
            .withColumn("_kept", F.when(changed, kept))
            .select(id_column, F.when(changed, n_removed).otherwise(0).alias("n_removed_lines"),
                    F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col("_text")).alias("text")))


def deduplicated_lines(spark: SparkSession, store: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier one holds."""
    return without_repeats(spark.read.parquet(f"{store}/documents.parquet"))
