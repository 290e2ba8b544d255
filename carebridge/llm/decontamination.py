"""Find benchmark passages in documents, also with some words replaced.

Spaced seeds: a fixed mask looks at some words of a window and ignores the others, so a replaced word spoils only the
windows in which it is looked at. Every document window whose seed hash also occurs in a benchmark item gives an
alignment of the two texts; the words around it are then compared one by one.

A passage counts as leaked if an aligned stretch, of which at least 80 % of the words are equal, has ``MIN_WORDS``
equal words, or 80 % of the item's words where the item is shorter. Case is ignored. Items travel to the tasks in
blocks of bounded size, and the documents are read once per block.

Defined results: null and empty texts on either side match nothing, nor do items of fewer than five words, which
can't be told from chance. Repeated items and documents are reported one by one. Other columns are ignored by
``benchmark_leaks`` and pass through ``without_leaks``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from carebridge.llm.words import U64, TextBlock, mix, running_total, text_blocks

MASKS = ("11111", "1101011", "110010011")
MIN_WORDS = 13
AGREEMENT = 4, 5         # four of five words are equal
BLOCK_CHARS = 8_000_000  # of benchmark text
MATCHES = 1 << 20        # pairs of equal seeds that are held in memory at a time
_FACTOR = U64(0xD6E8FEB86659FD93)


def seed_hashes(words: np.ndarray, doc: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the looked-at words of each window within one text, and the window's first word."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    h = np.full(n, len(mask), U64)
    for k, looked_at in enumerate(mask):
        if looked_at == "1":
            h = h * _FACTOR + words[k:k + n]
    at = np.flatnonzero(doc[:n] == doc[len(mask) - 1:])
    return mix(h[at]), at


@dataclass
class Passages:
    """A block of benchmark items: their words, and where each seed hash occurs."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray  # first word of the window, counted over all items
    present: np.ndarray  # whether any seed has these leading bits

    @classmethod
    def of(cls, ids: list, texts: list) -> Passages:
        words, docs, bounds = [], [], [0]
        for block in text_blocks(pc.utf8_lower(pa.array(texts, pa.string()))):
            words.append(block.word_hashes())
            docs.append(block.doc + block.first_row)
            bounds.extend(bounds[-1] + np.cumsum(block.per_doc(block.doc)))
        words, doc = np.concatenate(words), np.concatenate(docs)
        seeds, at = map(np.concatenate, zip(*(seed_hashes(words, doc, mask) for mask in MASKS), strict=True))
        order = np.argsort(seeds)
        present = np.zeros(1 << 24, bool)
        present[seeds >> U64(40)] = True
        return cls(ids, words, np.array(bounds), seeds[order], at[order], np.packbits(present))

    def alignments(self, block: TextBlock, words: np.ndarray, present: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item, and shift from the item's words to the text's, for all windows with equal seeds, each once."""
        n_items, n_shifts = len(self.bounds) - 1, len(words) + len(self.words)
        found = [np.zeros(0, np.int64)]
        for mask in MASKS:
            h, at = seed_hashes(words, block.doc, mask)
            maybe = present[h >> U64(40)]
            h, at = h[maybe], at[maybe]
            first, last = np.searchsorted(self.seeds, h), np.searchsorted(self.seeds, h, "right")
            so_far, begin = running_total(last - first), 0
            while begin < len(h):  # a text and an item that repeat one word have a match for every two of their windows
                end = max(begin + 1, int(np.searchsorted(so_far, so_far[begin] + MATCHES, "right")) - 1)
                n = (last - first)[begin:end]
                place = np.repeat(first[begin:end] - so_far[begin:end], n) + np.arange(so_far[begin], so_far[end])
                in_item, in_doc = self.seed_at[place], np.repeat(at[begin:end], n)
                item = np.searchsorted(self.bounds, in_item, "right") - 1
                found.append(np.unique((block.doc[in_doc] * n_items + item) * n_shifts + in_doc - in_item + len(self.words)))
                begin = end
        pair, shift = np.divmod(np.unique(np.concatenate(found)), n_shifts)
        doc, item = np.divmod(pair, n_items)
        return zip(doc.tolist(), item.tolist(), (shift - len(self.words)).tolist(), strict=True)

    def leaks(self, block: TextBlock, present: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(text, item) -> equal words, first word and word after the stretch, counted in the text."""
        words, doc_bounds = block.word_hashes(), block.word_bounds()
        found = {}
        for doc, item, shift in self.alignments(block, words, present):
            low = max(self.bounds[item], doc_bounds[doc] - shift)
            high = min(self.bounds[item + 1], doc_bounds[doc + 1] - shift)
            equal = self.words[low:high] == words[low + shift:high + shift]
            start, stop = best_stretch(equal)
            n = int(equal[start:stop].sum())
            length = self.bounds[item + 1] - self.bounds[item]
            if (n >= MIN_WORDS or AGREEMENT[1] * n >= AGREEMENT[0] * length) and n > found.get((doc, item), (0,))[0]:
                begin = int(low + shift + start - doc_bounds[doc])
                found[doc, item] = (n, begin, begin + int(stop - start))
        return found


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with most equal words among all that reach the agreement; it begins and ends with an equal word."""
    needed, of = AGREEMENT
    gain = running_total(np.where(equal, of - needed, -needed))  # a stretch agrees if it ends no lower than it begins
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)  # the first place that is no higher
    so_far = running_total(equal)
    stop = int(np.argmax(so_far - so_far[starts]))
    start = int(starts[stop])
    return start + int(np.argmax(equal[start:stop])) if stop > start else start, stop


def _passage_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Passages]:
    ids, texts, size = [], [], 0
    for row in chain(benchmark.select(item_column, text_column).toLocalIterator(), [None]):
        if row is not None and row[1]:
            ids.append(row[0])
            texts.append(row[1])
            size += len(row[1])
        if ids and (row is None or size >= BLOCK_CHARS):
            yield Passages.of(ids, texts)
            ids, texts, size = [], [], 0


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                    text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage, and where in the document."""
    spark = docs.sparkSession
    types = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    item_type = benchmark.select(item_column).limit(0).toArrow().schema.field(0).type
    schema = (f"`{id_column}` {types[0]}, `{item_column}` {types[1]}, n_equal_words long, first_word long, "
              "end_word long")

    def search(passages: Passages) -> DataFrame:
        shared = spark.sparkContext.broadcast(passages)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            present = np.unpackbits(own.present).view(bool)
            for batch in batches:
                for block in text_blocks(pc.utf8_lower(batch.column(1))):
                    found = own.leaks(block, present)
                    if found:
                        rows = pa.array([doc + block.first_row for doc, _ in found])
                        places = [pa.array(x, pa.int64()) for x in zip(*found.values(), strict=True)]
                        items = pa.array([own.ids[item] for _, item in found], item_type)
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), items, *places],
                                                         [id_column, item_column, "n_equal_words", "first_word",
                                                          "end_word"])

        return docs.select(id_column, text_column).mapInArrow(find, schema)

    parts = [search(passages) for passages in _passage_blocks(benchmark, item_column, text_column)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, item_column: str = "item_id",
                  text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns, without a shuffle."""
    place = docs.columns.index(text_column)
    for passages in _passage_blocks(benchmark, item_column, text_column):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def select(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            present = np.unpackbits(own.present).view(bool)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in text_blocks(pc.utf8_lower(batch.column(place))):
                    clean[[doc + block.first_row for doc, _ in own.leaks(block, present)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(select, docs.schema)
    return docs


def document_leaks(spark: SparkSession, store: str) -> DataFrame:
    """All ``documents`` that hold a passage of ``benchmark``."""
    return benchmark_leaks(spark.read.parquet(f"{store}/documents.parquet"),
                           spark.read.parquet(f"{store}/benchmark.parquet"))
