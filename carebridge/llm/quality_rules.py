"""Quality rules with a ledger of failures.

Every rule is evaluated once for every document. The ledger keeps what was measured and one failure bit per rule;
policies are sets of rules, applied later as bit masks, so a new policy or an ablation never reads the texts again.

Defined results: a null or empty text has no words and fails ``few_words``. Rows with a repeated or null id are
measured one by one. Columns other than the id and the text are ignored by the ledger and pass through
``keep_passing`` unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.llm.words import repeats, running_total, text_blocks, window_hashes

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
            "n_marks", "n_distinct_words")

# Rule name -> whether the measurements fail it. A rule's bit is its place in this table, so new rules go last.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 5 * m["n_symbols"] > m["n_words"],
    "exclamations": lambda m: 2 * m["n_marks"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "upper_case": lambda m: 2 * m["n_upper"] > m["word_chars"],
    "few_distinct_words": lambda m: (m["n_words"] >= 50) & (10 * m["n_distinct_words"] < m["n_words"]),
    # Distinct words grow about with the root of the length: a tenth of 1,000 words, a hundredth of 100,000.
    "few_distinct_for_length": lambda m: ((m["n_words"] >= 50) & (10 * m["n_distinct_words"] < m["n_words"])
                                          & (m["n_distinct_words"] ** 2 < 10 * m["n_words"])),
}

# Versions stay as they are once used; a change gets a new name.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "exclamations", "repeated_lines", "word_length",
           "few_distinct_words"),
    "v2": ("few_words", "repeated_windows", "symbols", "exclamations", "repeated_lines", "word_length",
           "few_distinct_for_length"),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under a policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    out = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
    for block in text_blocks(texts):
        data, doc = block.data, block.doc
        chars = running_total((data & 0xC0) != 0x80)
        words = block.word_hashes()
        n_words = block.per_doc(doc)
        windows, at = window_hashes(words, doc, WINDOW)
        again = np.zeros(len(words), bool)
        again[at[repeats(doc[at], windows, first_too=True)]] = True
        covered = again.copy()
        for k in range(1, WINDOW):
            covered[k:] |= again[:-k]
        starts, ends, line_doc = block.lines()
        found = {
            "n_words": n_words,
            "word_chars": block.per_doc(doc, chars[block.ends] - chars[block.starts]),
            "n_symbols": block.count_bytes(_SYMBOL[data]),
            "n_upper": block.count_bytes((data >= 65) & (data <= 90)),
            "n_marks": block.count_bytes(data == 33),
            "n_distinct_words": n_words - block.per_doc(doc[repeats(doc, words)]),
            "n_repeat_words": block.per_doc(doc[covered]),
            "n_lines": block.per_doc(line_doc),
            "n_dup_lines": block.per_doc(line_doc[repeats(line_doc, block.range_hashes(starts, ends))]),
        }
        for name, values in found.items():
            out[name][block.first_row:block.first_row + block.n_docs] = values
    return out


def failure_bits(measured: dict[str, np.ndarray]) -> np.ndarray:
    """One bit for each rule that a document fails."""
    return sum(rule(measured).astype(np.int64) << bit for bit, rule in enumerate(RULES.values()))


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, every measurement, and ``failed``, the bits of the rules it fails."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, measured.values()), pa.array(failure_bits(measured))],
                [id_column, *measured, "failed"])

    schema = ", ".join([f"`{id_column}` {id_type}", *(f"{name} long" for name in MEASURES), "failed long"])
    return docs.select(id_column, text_column).mapInArrow(evaluate, schema)


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """The ledger with ``kept``: whether the document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(policy)) == 0)


def ablations(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """For each rule of a policy, how many documents fail it, and how many would be kept without it."""
    names, mask = list(RULES), policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).alias("bit"))
                      for rule in POLICIES[policy]))
    return (patterns.select("failed", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
                 .alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_passing(docs: DataFrame, policy: str = "v2", text_column: str = "text") -> DataFrame:
    """The documents that fail no rule of the policy, with all their columns, without a shuffle."""
    mask, place = policy_mask(policy), docs.columns.index(text_column)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(failure_bits(measure(batch.column(place))) & mask == 0))

    return docs.mapInArrow(select, docs.schema)


def quality_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The ledger of all ``documents`` with the base rules' and the current policy's verdicts."""
    ledger = apply_policy(rule_ledger(spark.read.parquet(f"{store}/documents.parquet")))
    return ledger.withColumn("base_failed", F.col("failed").bitwiseAND(policy_mask("base")) != 0)
