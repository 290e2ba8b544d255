"""Find known licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the copyright line, so all of these are
evened out before a text is digested. Each document is looked up as a whole, and each of its paragraphs and lines too,
since a licence usually stands beside other text. Full licences and notices of source files are also found as passages, that
is anywhere among the words of a document, however these are parted into paragraphs: wherever one of their first words stand,
the words from there on are digested, as many as the known texts with this opening have. The digests of the known texts are few
and fixed, so they are broadcast; the documents are read once, and only what was found is shuffled.

Defined results: null and empty texts, and texts of copyright lines alone, match nothing. Repeated documents are reported
one by one, and a text that occurs several times in one document counts its occurrences. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.llm.licence_texts import KNOWN_TEXTS, PASSAGES

# A line that only names the holder of a copyright. "Copyright notice" and the like within a sentence stay.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\p{L}\p{N}\n]*(?:\(c\)|©|copyright|[0-9]{4})[^\n]*$"
OPENING_WORDS = 5
SPELLINGS = (  # pattern, the form that all its spellings take
    (r"\blicen[cs](e[sd]?|ing)\b", "licens$1"),
    (r"\bsub[ -]licens", "sublicens"),
    (r"\bnon[ -]infringement\b", "noninfringement"),
    (r"\bv(?:ersion)?[ .]*(?=[0-9])", ""),
    (r"\bcopyright (?:owner|holder)s?\b", "copyright holder"),
    (r"\bcreative commons\b", "cc"),
    (r"\bhttps\b", "http"),
    (r"\b(?:regents|authors?)(?= (?:and|or) contributors\b)", "copyright holder"),
    (r"\bneither the name of (?:[^ ]+ ){1,12}?nor the names of\b", "neither the name of the copyright holder nor the names of"),
)


def plain(text: Column) -> Column:
    """Lower case, no copyright lines; line breaks stay, all other runs of non-letters become a space."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")


def joined(text: Column) -> Column:
    """The words of a plain text in one line and one spelling."""
    text = F.trim(F.regexp_replace(text, r"[ \n]+", " "))
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return text


def openings(spark: SparkSession) -> list[tuple[str, int]]:
    """The first words and the number of words of every known passage. No passage has an opening but at its start."""
    texts = spark.range(1).select(F.array(*(joined(plain(F.lit(text))) for _, text in PASSAGES))).first()[0]
    return sorted({(" ".join(text.split(" ")[:OPENING_WORDS]), text.count(" ") + 1) for text in texts})


def passages(words: Column, known: list[tuple[str, int]]) -> Column:
    """The parts of a canonical text that begin like a known passage and are as long as it."""
    starts = "|".join(sorted({opening for opening, _ in known}))  # letters, digits and spaces only
    lengths = F.array(*(F.struct(F.lit(opening).alias("opening"), F.lit(n).alias("n")) for opening, n in known))

    def windows(part: Column) -> Column:
        n_spaces = F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
        long_enough = F.filter(lengths, lambda own: F.startswith(part, own["opening"]) & (n_spaces >= own["n"] - 1))
        return F.transform(long_enough, lambda own: F.call_function("substring_index", part, F.lit(" "), own["n"]))

    return F.flatten(F.transform(F.split(words, f"(?<![^ ])(?=(?:{starts})(?![^ ]))"), windows))


def known_digests(spark: SparkSession) -> DataFrame:
    """Licence id and digest of every known text."""
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
                               for name, text in KNOWN_TEXTS))).alias("known")
    return (spark.range(1).select(rows)
            .select("known.licence", F.sha2(joined(plain(F.col("known.text"))), 256).alias("digest"))
            .distinct())


def licence_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document, licence and scope ('document', 'passage', 'paragraph' or 'line') with its number of
    occurrences."""
    known = known_digests(docs.sparkSession)
    # Every known text has this stem or phrase, so other documents need no canonical form.
    text = F.when(F.lower(text_column).rlike("licen[cs]|permission|redistribution|rights reserved"), F.col(text_column))
    found = (docs.select(id_column, plain(text).alias("_plain")).where(F.col("_plain").isNotNull())
             .withColumn("_words", joined(F.col("_plain"))))

    def units(scope: str, texts: Column) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(scope).alias("scope"), t.alias("unit")))

    parts = F.flatten(F.array(
        units("document", F.array("_words")),
        units("passage", passages(F.col("_words"), openings(docs.sparkSession))),
        units("paragraph", F.transform(F.split("_plain", r"\n *\n"), joined)),
        units("line", F.transform(F.split("_plain", "\n"), joined))))
    return (found.select(id_column, F.explode(parts).alias("_part"))
            .select(id_column, "_part.scope", F.sha2("_part.unit", 256).alias("digest"))
            .join(F.broadcast(known), "digest")
            .groupBy(id_column, "scope", "licence").agg(F.count("*").alias("n_found")))


def document_licences(spark: SparkSession, store: str) -> DataFrame:
    """Every known licence text found in ``documents``."""
    return licence_scan(spark.read.parquet(f"{store}/documents.parquet"))
