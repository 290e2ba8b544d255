"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Words are counted over the whole training part of the corpus. The frequent words have vectors of their own; how many
grows with the cube root of the corpus. All others share the vector of their last letters, and a token's probability is then
that of its ending times its smoothed share among the words with this ending.

The vectors of the four tokens before a token are weighted by place and added. The product of this sum with the token's
output vector is its score. The model learns to tell the tokens that follow a context from noise, and learns from every token
of the training texts. Learners go through their texts side by side, and the mean of their vectors goes into the next round.
The corpus sets the number of learners, whatever the number of partitions, so what they send stays in proportion to it.

To give normalised probabilities at a bearable cost, words are dealt into groups by their endings, about as many groups as
there are words in each. A word's probability is that of its group times its own within the group. Batched matrix products
give both for many tokens at once.

Tokens are the words of the text, with A-Z in lower case, and one end. Counts of the more frequent words travel to the
tasks as an array of bounded size; rarer words are looked up by a join.

Defined results: a null or empty text has one token, its end. Rows with repeated ids are scored one by one; a row
without an id belongs to the training part. Other columns are ignored.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.llm.words import U64, TextBlock, mix, running_total, text_blocks
from carebridge.session import stored

WORDS_PER_ROOT = 32  # words with vectors of their own, for each unit of the cube root of the number of tokens
ENDINGS = 256        # vectors that the other words share
SHARE = 200          # tokens that one learner has, for each vector
CONTEXT = 4          # tokens before a token that the model looks at
RUN = 32             # tokens that are learned in a row
HEAD_WORDS = 1 << 19  # most word counts that travel to the tasks
SMOOTHING = 0.1
END = np.int64(-1)
DIMENSIONS, NOISE, BATCH, RATE = 32, 64, 1024, 0.1
SENT = 1024  # vectors that learners send in one row
SCORED, BY_GROUP = 1 << 16, 1 << 11  # tokens that are scored at once, and those in one product with all groups


def held_out(id_column: str) -> Column:
    """A tenth of the documents, told by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, and last two bytes of each token, in order."""
    ends_at = block.word_bounds()[1:]
    last = block.data[block.ends - 1].astype(np.int64)
    before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0)
    return (np.insert(block.word_hashes().view(np.int64), ends_at, END),
            np.insert(block.doc, ends_at, np.arange(block.n_docs)), np.insert(last * 256 + before, ends_at, 0))


def keep_freed_memory() -> None:
    """Let the C library reuse the memory of arrays, as handing it back after each step takes time.

    It does so for arrays up to the size of the largest one freed so far, but not beyond 32 MB."""
    np.empty(31 << 20, np.uint8)


def count_words(docs: DataFrame, text_column: str) -> DataFrame:
    """Every token of the texts: its hash, ending and count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch.column(0), fold_case=True):
                words, _, ending = tokens(block)
                words, first, n = np.unique(words, return_index=True, return_counts=True)
                found.append(pa.table({"word": words, "ending": ending[first], "n": n}))
            if found:
                counts = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("ending", "min"), ("n", "sum")])
                yield from counts.select(["word", "ending_min", "n_sum"]).rename_columns(["word", "ending", "n"]).to_batches()

    return (docs.select(text_column).mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def shared_vector(ending: np.ndarray) -> np.ndarray:
    """Which of the ENDINGS shared vectors words with this ending have."""
    return (mix(ending.astype(U64)) % U64(ENDINGS)).astype(np.int64)


@dataclass
class Vocabulary:
    """What the tasks know of the training part's words.

    A unit is a word with a vector of its own, or all other words whose endings share a vector."""

    own: np.ndarray          # words with vectors of their own, sorted
    own_unit: np.ndarray
    head: np.ndarray         # the more frequent words, sorted
    head_counts: np.ndarray
    unit_counts: np.ndarray
    unit_norm: np.ndarray    # log10 of each unit's smoothed total
    n_tokens: int
    n_words: int

    @property
    def n_units(self) -> int:
        return len(self.unit_counts)

    def units(self, words: np.ndarray, ending: np.ndarray) -> np.ndarray:
        shared = len(self.own) + shared_vector(ending)
        if not len(self.own):
            return shared
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, self.own_unit[at], shared)

    def counts(self, words: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The counts of the head words among these, 0 for all others."""
        found = np.where(units < len(self.own), self.unit_counts[units], 0)
        others = np.flatnonzero(units >= len(self.own))  # only they need a search of the whole head
        if len(self.head) and len(others):
            at = np.minimum(np.searchsorted(self.head, words[others]), len(self.head) - 1)
            found[others] = np.where(self.head[at] == words[others], self.head_counts[at], 0)
        return found

    def contexts(self, units: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The units of the CONTEXT tokens before each token in its text, the nearest first; n_units where there is none."""
        before = np.full((len(units), CONTEXT), self.n_units, np.int32)
        for k in range(1, CONTEXT + 1):
            before[k:, k - 1] = np.where(doc[k:] == doc[:-k], units[:-k], self.n_units)
        return before

    def runs(self, units: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """All units as rows of RUN, the last one first, then the CONTEXT units before them. n_units stands before each text."""
        at = np.arange(len(units)) + CONTEXT * (doc - doc[0] + 1)
        padded = np.full(-(-(at[-1] + 1 - CONTEXT) // RUN) * RUN + CONTEXT, self.n_units, np.int32)
        padded[at] = units
        return np.lib.stride_tricks.sliding_window_view(padded, RUN + CONTEXT)[::RUN, ::-1]


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Units, head words and totals from the stored word counts."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = F.floor(8 * F.log2("n"))  # eight steps for each doubling, so few rows whatever the corpus
    steps, total, least = counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), 0, None
    for row in sorted(steps, key=lambda row: -row["size"]):
        total += row["n"]
        if total > HEAD_WORDS:
            break
        least = row["size"]
    found = counts.where(size >= least if least is not None else F.lit(False)).select("word", "n", "ending").toArrow()
    head, n, ending = (column.to_numpy() for column in found.columns)
    order = np.argsort(head)
    head, n, ending = head[order], n[order], ending[order]
    own = np.argsort(-n, kind="stable")[:round(WORDS_PER_ROOT * n_tokens ** (1 / 3))]
    own = own[np.lexsort((head[own], ending[own]))]  # units with like endings are neighbours
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()  # 65,536 at most
    shared = shared_vector(by_ending["ending"].to_numpy())
    others, distinct = (np.bincount(shared, by_ending[name].to_numpy(), ENDINGS)
                        - np.bincount(shared_vector(ending[own]), weights, ENDINGS)
                        for name, weights in (("n", n[own]), ("words", np.ones(len(own)))))
    norm = np.log10(np.concatenate((n[own] + SMOOTHING, others + SMOOTHING * (distinct + 1))))
    by_word = np.argsort(head[own])
    return Vocabulary(head[own][by_word], by_word, head, n, np.concatenate((n[own], others)), norm, n_tokens, n_words)


class Vectors:
    """Rows of numbers that climb slopes, each at its own pace. ``seen`` counts the examples that each row had in this round."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float32)
        self.squares, self.seen = np.full_like(self.values, 1e-2), np.zeros(len(values), np.float32)

    def climb(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add the slopes to the given rows, which may repeat, each divided by the root of its squares so far."""
        order = np.argsort(rows.astype(np.uint16) if len(self.values) <= 1 << 16 else rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        self.step(rows[first], np.add.reduceat(slopes.take(order, 0), first))

    def step(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Like ``climb``, for rows that don't repeat. Overwrites the slopes."""
        squares = slopes * slopes
        squares += self.squares.take(rows, 0)
        self.squares[rows] = squares
        slopes *= RATE
        slopes /= np.sqrt(squares, out=squares)
        slopes += self.values.take(rows, 0)
        self.values[rows] = slopes


def log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The normalised log probability of the chosen column of each row. Overwrites the scores.

    Training keeps scores near log probabilities, so their powers can't overflow."""
    picked = scores[np.arange(len(scores)), chosen]
    return picked - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))


class Model:
    """The trained vectors. Units are numbered so that each group is a range of them."""

    def __init__(self, unit_counts: np.ndarray, seed: int = 5):
        random = self.random = np.random.default_rng(seed)
        n_units = len(unit_counts)
        self.first = np.linspace(0, n_units, round(n_units ** 0.5) + 1).astype(np.int64)  # unit of each group
        self.group = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        share = (unit_counts + 1) / (unit_counts.sum() + n_units)
        self.chances, self.log_noise = np.cumsum(share), np.log(NOISE * share).astype(np.float32)
        self.inputs = Vectors(random.normal(0, 0.1, (n_units + 1, DIMENSIONS)))
        self.weights = Vectors(np.ones((CONTEXT, DIMENSIONS)))
        # Output vectors end with a bias.
        self.words, self.groups = (Vectors(np.column_stack((random.normal(0, 0.1, (len(p), DIMENSIONS)), np.log(p))))
                                   for p in (share, np.bincount(self.group, share)))

    @property
    def parts(self) -> tuple[Vectors, ...]:
        return self.inputs, self.weights, self.words, self.groups

    def hidden(self, contexts: np.ndarray) -> np.ndarray:
        total = np.ones((len(contexts), DIMENSIONS + 1), np.float32)
        total[:, :-1] = sum(self.inputs.values.take(contexts[:, k], 0) * self.weights.values[k] for k in range(CONTEXT))
        return total

    def learn_words(self, hidden: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Tell the units from noise, by one step. Returns the slopes of the context sums."""
        noise = np.minimum(np.searchsorted(self.chances, self.random.random(NOISE)), len(self.chances) - 1)
        right, wrong = self.words.values.take(units, 0), self.words.values[noise]
        up = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, right) - self.log_noise[units]))
        down = hidden @ wrong.T
        np.subtract(self.log_noise[noise], down, out=down)
        np.exp(down, out=down)
        down += 1
        np.divide(-1, down, out=down)
        right *= up[:, None]
        right += down @ wrong
        self.words.climb(np.concatenate((units, noise)), np.concatenate((up[:, None] * hidden, down.T @ hidden)))
        return right

    def learn_groups(self, hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Make the chosen groups likelier than all others, by one step. Returns the slopes of the context sums."""
        chances = hidden @ self.groups.values.T
        np.exp(chances, out=chances)
        chances *= (-1 / (chances @ np.ones(chances.shape[1], np.float32)))[:, None]
        chances[np.arange(len(chosen)), chosen] += 1
        back = chances @ self.groups.values
        self.groups.step(np.arange(len(self.groups.values)), chances.T @ hidden)
        return back

    def train(self, runs: np.ndarray) -> Model:
        """Learn from rows of consecutive units, the last one first. Each but the CONTEXT earliest is learned from those before it."""
        none, length = len(self.group), runs.shape[1] - CONTEXT
        order, some = self.random.permutation(len(runs)), max(1, BATCH // length)
        for start in range(0, len(order), some):
            run = runs[order[start:start + some]]
            before, weights = self.inputs.values.take(run, 0), self.weights.values
            earlier = [before[:, k:k + length] for k in range(1, CONTEXT + 1)]
            units = run[:, :length].ravel()
            real = np.flatnonzero(units < none)
            if not len(real):
                continue
            hidden = np.ones((len(real), DIMENSIONS + 1), np.float32)
            hidden[:, :-1] = sum(values * weight for values, weight in zip(earlier, weights)).reshape(-1, DIMENSIONS)[real]
            back = np.zeros((len(units), DIMENSIONS), np.float32)
            back[real] = (self.learn_words(hidden, units[real]) + self.learn_groups(hidden, self.group[units[real]]))[:, :-1]
            back = back.reshape(len(run), length, DIMENSIONS)
            by_place = np.stack([np.einsum("rij,rij->j", back, values) for values in earlier])
            slopes = np.zeros_like(before)
            for k, weight in enumerate(weights, 1):
                slopes[:, k:k + length] += back * weight
            self.inputs.climb(run.ravel(), slopes.reshape(-1, DIMENSIONS))
            self.weights.step(np.arange(CONTEXT), by_place)
        seen = np.bincount(runs[:, :length].ravel(), minlength=none + 1)
        for part, n in zip(self.parts, (seen, seen[:-1].sum(), seen[:-1], seen[:-1].sum())):
            part.seen += n
        return self

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The log10 probability of each unit after its context."""
        found = np.zeros(len(units))
        for start in range(0, len(units), SCORED):
            some = slice(start, start + SCORED)
            group = self.group[units[some]]
            hidden, logs = np.empty((len(group), DIMENSIONS + 1), np.float32), np.empty(len(group))
            for k in range(0, len(group), BY_GROUP):
                few = slice(k, k + BY_GROUP)  # they stay in the processor's cache
                hidden[few] = self.hidden(contexts[some][few])
                logs[few] = log_share(hidden[few] @ self.groups.values.T, group[few])
            order = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[order], np.arange(len(self.first)))
            for k in np.flatnonzero(np.diff(bounds)):
                rows, first = order[bounds[k]:bounds[k + 1]], self.first[k]
                logs[rows] += log_share(hidden.take(rows, 0) @ self.words.values[first:self.first[k + 1]].T,
                                        units[some][rows] - first)
            found[some] = logs
        return found / np.log(10)


def learn_apart(docs: DataFrame, vocabulary: Vocabulary, model: Model) -> Model:
    """Every ``learner`` goes on from the model with all rows of ``text`` that name it. Returns the mean of their models.

    The mean of a vector is weighted by how often each learner met its unit."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def learn(learner: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        own, start = shared.value
        learned = copy.deepcopy(start)
        for batch in batches:
            for block in text_blocks(batch.column("text"), fold_case=True):
                words, doc, ending = tokens(block)
                units = own.units(words, ending)
                learned.train(own.runs(units, doc))
        for k, part in enumerate(learned.parts):
            table = np.column_stack((part.values, part.squares, part.seen))
            for first in range(0, len(table), SENT):
                yield pa.RecordBatch.from_pylist([{"part": k, "first": first, "learner": learner[0].as_py(),
                                                   "numbers": table[first:first + SENT].tobytes()}])

    def mean(group: pa.Table) -> pa.Table:
        group = group.sort_by("learner")  # so that each run adds in the same order
        k, first = group["part"][0].as_py(), group["first"][0].as_py()
        width = 2 * shared.value[1].parts[k].values.shape[1] + 1
        total = 0
        for numbers in group["numbers"]:
            table = np.frombuffer(numbers.as_py(), np.float32).reshape(-1, width).astype(np.float64)
            table[:, -1] += 1e-3  # units that nobody met have moved as noise
            table[:, :-1] *= table[:, -1:]
            total = total + table
        return pa.table({"part": [k], "first": [first], "numbers": [(total[:, :-1] / total[:, -1:]).astype(np.float32).tobytes()]})

    found = (docs.groupBy("learner").applyInArrow(learn, "part long, first long, learner long, numbers binary")
             .groupBy("part", "first").applyInArrow(mean, "part long, first long, numbers binary"))
    for row in found.toArrow().to_pylist():  # as large as the model
        part = model.parts[row["part"]]
        table = np.frombuffer(row["numbers"], np.float32).reshape(-1, 2 * part.values.shape[1])
        rows = slice(row["first"], row["first"] + len(table))
        part.values[rows], part.squares[rows] = np.hsplit(table, 2)
    return model


def train_model(docs: DataFrame, id_column: str, text_column: str, vocabulary: Vocabulary) -> Model:
    """Learn from every token of all texts, once.

    The texts are dealt into rounds, each four times as large as the one before. The first has one learner, the later ones have
    ever more, which start from the mean of the models before. A learner has about SHARE tokens for each vector."""
    model = Model(vocabulary.unit_counts)
    learners = vocabulary.n_tokens / (SHARE * vocabulary.n_units)
    rounds = max(1, int(np.log(3 * learners + 1) / np.log(4)))
    whole, done = (4 ** rounds - 1) // 3, 0
    place = F.xxhash64(id_column, text_column)
    for k in range(rounds):
        turn = F.pmod(place, F.lit(whole))
        n = max(1, round(learners * 4 ** k / whole))
        some = (docs.where((turn >= done) & (turn < done + 4 ** k))
                .select(F.col(text_column).alias("text"), place.alias("place"), F.pmod(F.hash(place), F.lit(n)).alias("learner")))
        done += 4 ** k
        some = some.repartition(4 * n, "learner").sortWithinPartitions("learner", "place")  # few learners have to share a task
        model = learn_apart(some, vocabulary, model)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model, id_column: str,
                text_column: str) -> DataFrame:
    """One row per document: tokens, known tokens, the log10 probability by word counts alone, and the model's."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    id_type = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        own, learned = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1), fold_case=True):
                words, doc, ending = tokens(block)
                units = own.units(words, ending)
                by_unit = learned.log_probabilities(own.contexts(units, doc), units) - own.unit_norm[units]
                n = own.counts(words, units)
                frequent = n > 0
                logs = np.log10(n[frequent] + SMOOTHING)
                rare = running_total(np.bincount(doc[~frequent], minlength=block.n_docs)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.n_docs), pa.array(block.per_doc(doc)),
                     pa.array(block.per_doc(doc[frequent])), pa.array(np.bincount(doc[frequent], logs, block.n_docs)),
                     pa.array(np.bincount(doc, by_unit, block.n_docs)),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~frequent]))],
                    ["id", "n_tokens", "n_known", "logs", "by_unit", "rare"])

    scored = stored(docs.select(id_column, text_column)
                    .mapInArrow(score, f"id {id_type}, n_tokens long, n_known long, logs double, by_unit double, "
                                       "rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    norm = float(np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)))
    return (scored.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_column), "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * norm).alias("base_score"), (logs + F.col("by_unit")).alias("score")))


def language_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all documents by a model that learns from those that are not held out."""
    training = docs.where(~held_out(id_column))
    counts = stored(count_words(training, text_column), "word-counts")
    vocabulary = build_vocabulary(counts)
    model = train_model(training, id_column, text_column, vocabulary)
    scores = score_texts(docs, counts, vocabulary, model, id_column, text_column)
    return scores.withColumn("held_out", held_out(id_column))


def document_scores(spark: SparkSession, store: str) -> DataFrame:
    """The log10 probability of all ``documents``, by word counts and by the model."""
    return (language_scores(spark.read.parquet(f"{store}/documents.parquet"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
