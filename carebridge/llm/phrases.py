"""Collocations: phrases of several words that occur together far more often than their parts suggest.

The corpus is cut into shards of some megabytes. Each gets an FM-index over its words: the places of the text sorted by
the words that follow, and for each the word before it. A phrase is an interval of that order. One step finds the
intervals of all phrases that are one word longer to the left at once; longer phrases to the right are parts of an interval.
Counts of the shards are then summed.

A pass for each length keeps the sums small: a phrase is counted only where both phrases that are one word shorter are
frequent. What is frequent travels to the shards as a bit table of bounded size. A wrong hit in it costs some work and
changes no result, so counts are exact at every size.

A phrase is scored by its weakest cut into two parts, in whole numbers: 1000 * f(phrase) * words / (f(left) * f(right)).
Phrases that are never seen outside one longer phrase are left out.

Defined results: a null text is empty, a null language is ``und``. Words are lower-cased (A-Z only) and end at space and
tab; phrases do not cross ``.,;:!?`` or a line end. Repeated rows count as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.llm.words import U64, mix, text_blocks
from carebridge.session import stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
SHARD_BYTES = 4 << 20  # an index takes some 60 times its text in memory
FILTER_BITS = (22, 30)  # the bit table has 2^22 to 2^30 bits (128 MB)
_COUNTS = "lang string, phrase string, n long"
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: between words, 2: between pieces
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class WordIndex:
    """An FM-index over a sequence of words (whole numbers; 0 separates pieces) for phrases of up to ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = words = np.append(words, 0)
        rank, known = words, 1
        while True:
            # Places in order of the first ``known`` words from there on.
            self.places = np.argsort(rank, kind="stable")
            if known == depth:
                break
            ordered = rank[self.places]
            dense = np.empty(len(words), np.int64)
            dense[self.places] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            step = min(known, depth - known)
            rank = dense * len(words) + np.append(dense[step:], np.zeros(min(step, len(dense)), np.int64))
            known += step
        self.first = words[self.places]
        # Row ``longer[j]`` continues to the left as row j.
        self.longer = np.argsort(words[self.places - 1], kind="stable")

    def phrases(self, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... ``depth`` words: the length, a place of each distinct phrase, and how often it occurs."""
        interval = np.zeros(len(self.words), np.int64)  # of the empty phrase
        for length in range(1, depth + 1):
            before = interval[self.longer]
            inside = (before >= 0) & (self.first > 0)
            begins = inside.copy()
            begins[1:] &= (before[1:] != before[:-1]) | (self.first[1:] != self.first[:-1]) | ~inside[:-1]
            interval = np.where(inside, np.cumsum(begins) - 1, -1)
            yield length, self.places[begins], np.bincount(interval[inside], minlength=np.count_nonzero(begins))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts of consecutive documents, about SHARD_BYTES at a time."""
    waiting, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = min(len(batch), 1 + int(np.searchsorted(ends, done + SHARD_BYTES - size)))
            waiting.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1] - done)
            start = stop
            if size >= SHARD_BYTES:
                yield _joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    table = pa.Table.from_batches(batches)
    return tuple(pa.concat_arrays([chunk.cast(pa.large_string()) for chunk in column.chunks]) for column in table.columns)


class Shard:
    """The words of some documents: ``ids`` is 1 + language * vocabulary + word, with 0 between pieces."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        bounds = offsets - offsets[0]
        kind = _KIND[data]
        inside = np.concatenate(([False], kind == 0, [False]))
        edge = inside[1:] != inside[:-1]
        edge[bounds] |= inside[1:][bounds] | inside[:-1][bounds]
        starts = np.flatnonzero(edge & inside[1:])
        ends = np.flatnonzero(edge & inside[:-1])
        lengths = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(lengths), pa.py_buffer(_LOWER[data[kind == 0]])).dictionary_encode()
        doc = np.searchsorted(bounds, starts, "right") - 1
        langs = pc.fill_null(langs, "und").dictionary_encode()
        self.langs, self.vocabulary = langs.dictionary, words.dictionary
        ids = 1 + langs.indices.to_numpy()[doc].astype(np.int64) * len(self.vocabulary) + words.indices.to_numpy()
        pieces = np.cumsum(kind == 2, dtype=np.int32)[starts] if len(starts) else np.zeros(0, np.int32)
        new_piece = np.flatnonzero((pieces[1:] != pieces[:-1]) | (doc[1:] != doc[:-1])) + 1
        self.ids = np.insert(ids, new_piece, 0)

    def word_hashes(self) -> np.ndarray:
        """A hash of each place's word; 0 between pieces."""
        hashes = np.zeros(len(self.vocabulary) + 1, U64)
        for block in text_blocks(self.vocabulary):
            hashes[1 + block.first_row:1 + block.first_row + block.n_docs] = block.range_hashes(
                block.bounds[:-1], block.bounds[1:])
        return hashes[np.where(self.ids > 0, 1 + (self.ids - 1) % max(1, len(self.vocabulary)), 0)]

    def table(self, places: np.ndarray, length: int, counts: np.ndarray) -> pa.RecordBatch:
        """Language, text and count of the phrases of ``length`` words at the given places."""
        size = max(1, len(self.vocabulary))
        words = [self.vocabulary.take(pa.array((self.ids[places + k] - 1) % size)) for k in range(length)]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if length > 1 else words[0]
        langs = self.langs.take(pa.array((self.ids[places] - 1) // size))
        return pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(counts)],
                                          ["lang", "phrase", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word, and the empty phrase for the number of all words of a language."""
    for langs, texts in _shards(batches):
        shard = Shard(langs, texts)
        ids, places, counts = np.unique(shard.ids, return_index=True, return_counts=True)
        worded = ids > 0
        if not worded.any():
            continue
        yield shard.table(places[worded], 1, counts[worded])
        totals = np.bincount((ids[worded] - 1) // len(shard.vocabulary), counts[worded]).astype(np.int64)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [shard.langs.take(pa.array(found)).cast(pa.string()), pa.array([""] * len(found)), pa.array(totals[found])],
            ["lang", "phrase", "n"])


def _phrase_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that begin at the given places."""
    hashes = np.zeros(len(starts), U64)
    for k in range(length):
        hashes = hashes * U64(0x9E3779B97F4A7C15) + words[starts + k]
    return mix(hashes)


class FrequentPhrases:
    """A bit table that holds every given phrase of ``length`` words, and few others."""

    def __init__(self, phrases: DataFrame, length: int):
        self.length = length
        n = phrases.count()
        self.bits = min(FILTER_BITS[1], max(FILTER_BITS[0], (16 * n).bit_length()))
        shift = U64(64 - self.bits)

        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(0)):
                    slot = _phrase_hashes(block.word_hashes(), block.word_bounds()[:-1], length) >> shift
                    slot = slot.astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(slot & 63)], ["at", "bit"])

        filled = (phrases.select("phrase").mapInArrow(slots, "at long, bit long")
                  .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit AS int))")).alias("bits")).toArrow())
        table = np.zeros(1 << (self.bits - 6), np.int64)
        table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
        self.table = phrases.sparkSession.sparkContext.broadcast(table)

    def at(self, shard: Shard) -> np.ndarray:
        """For each place of a shard, whether such a phrase may begin there."""
        separators = np.append(0, np.cumsum(shard.ids == 0))
        found = np.zeros(len(shard.ids), bool)
        starts = np.flatnonzero(separators[self.length:] == separators[:-self.length])
        slot = (_phrase_hashes(shard.word_hashes(), starts, self.length) >> U64(64 - self.bits)).astype(np.int64)
        found[starts] = (self.table.value[slot >> 6] >> (slot & 63)) & 1 == 1
        return found


def _longer_phrases(shorter: FrequentPhrases):
    """Counts the phrases that are one word longer than the given ones and begin and end with one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = shorter.length + 1
        for langs, texts in _shards(batches):
            shard = Shard(langs, texts)
            frequent = shorter.at(shard)
            begins = frequent & np.append(frequent[1:], False)
            covered = begins.copy()
            for k in range(1, length):
                covered[k:] |= begins[:-k]
            places = np.flatnonzero(covered)
            if not len(places):
                continue
            # Only these words are indexed, with a separator where others were left out.
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            places = np.insert(places, gaps, -1)
            words = np.where(places >= 0, shard.ids[places], 0)
            for found, starts, counts in WordIndex(words, length).phrases(length):
                if found == length:
                    wanted = begins[places[starts]]
                    yield shard.table(places[starts[wanted]], length, counts[wanted])

    return count


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, text_column: str = "text",
                  lang_column: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to MAX_WORDS words that occurs ``min_count`` times in its
    language, and of the empty phrase, whose ``n`` is the number of words."""
    texts = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))

    def summed(count, name: str) -> DataFrame:
        return stored(texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                      .where((F.col("n") >= min_count) | (F.col("phrase") == "")), name)

    counts = summed(_word_counts, "word-counts")
    found = counts.where("phrase != ''")
    for length in range(1, MAX_WORDS):
        found = summed(_longer_phrases(FrequentPhrases(found, length)), "phrase-counts")
        counts = counts.unionByName(found)
    return counts


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts at the
    weakest cut, ``l`` and ``r``, the number of words ``n``, and ``score``."""
    counts = phrase_counts(docs, min_count, text_column, lang_column)
    known = counts.where("phrase != ''")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    several = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase inside a longer one is also inside one that has a single word more.
    n_words = F.size("words")
    inner = (several.where(n_words > 2)
             .select("lang", "a", F.explode(F.array(part(F.lit(1), n_words - 1), part(F.lit(2), n_words - 1))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    free = several.join(inner, ["lang", "phrase"], "left").where(F.coalesce("within", F.lit(0)) < F.col("a"))
    cuts = (free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                    part(F.col("cut") + 1, n_words - F.col("cut")).alias("right")))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # The products pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(cast(1000 * a AS decimal(19)) * cast(total AS decimal(18))) "
                   "div (cast(l AS decimal(18)) * cast(r AS decimal(18)))").alias("score")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score"))
    # First the best of each part of a language, so that no task sorts a whole language.
    best = (F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(parts))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    return (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, store: str) -> DataFrame:
    """The collocations of all ``documents`` in each language."""
    return collocations(spark.read.parquet(f"{store}/documents.parquet"))
