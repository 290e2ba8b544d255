"""Find personal data by weak supervision.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone numbers. Strict patterns with their checks
give the base spans, which are always reported. Looser patterns propose further spans, such as written-out e-mail
addresses and national phone numbers. Labelers of three sorts (patterns, gazetteers, words before the span) vote on all
of them. Expectation-maximisation over the counts of equal votes estimates how reliable each labeler is, without any
labelled data, and the resulting probabilities train a logistic classifier of spans, which decides on the proposed ones.

The texts are read once, by built-in functions only. What reaches the driver is one count per combination of votes and
shape, whose number does not depend on the data.

Defined results: null and empty texts have no spans. Rows with repeated or null ids are searched one by one. Other columns
are ignored. Positions count characters from 0, and ends are exclusive.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.session import stored

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive repeats find what the plain patterns find, but in time linear in the text's length.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Z0-9-]++)++",
    "phone": r"(?<![0-9+(./-])(?<!\+[0-9]{1,3} )(?:\(0?[0-9]{2,4}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9./-])",
}
# A cheap test that every text with a match passes; most texts fail it and are spared the search.
HINTS = {
    "_email": "@", "_ip": r"[0-9]\.[0-9]", "_card": "[0-9]{2}|[0-9][ -][0-9]", "_phone": r"\+[0-9]",
    "_more_email": r"[(\[][Aa][Tt][)\]]", "_more_phone": "[0-9]{3}",
}
TOP_DOMAINS = "com org net edu gov mil int info biz io co uk de fr es it nl eu ch at be pt pl se no fi dk cz ru cn jp in br us ca au"
CUES = {
    "email": "mail|contact|write|address|reach",
    "ip": "ip|host|server|address|from|login|client",
    "card": "card|visa|mastercard|amex|payment|credit|debit",
    "phone": "phone|tel|call|mobile|fax|cell|contact|number",
}
COUNTER_CUES = "version|isbn|issn|order|invoice|page|fig|table|section|release|build"
CONTEXT = 30  # characters before a span that its labelers see
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
SMOOTHING = 1.0
RUN = 32  # matches whose places are counted together


def _located(kind: str, pattern: str, text: str, matches: str) -> Column:
    """The matches of a pattern with their places, which follow from the lengths of the matches and the gaps between."""
    gaps = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"),
                        F.lower(F.right(pair["gap"], F.lit(CONTEXT))).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")).cast(
            f"struct<at:int,spans:array<{SPAN}>>")

    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(f"struct<at:int,spans:array<{SPAN}>>")
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), F.col(matches).alias("match"))

    # Adding to an array copies it. So places are first counted within short runs of matches, and then moved by where each
    # run begins. Transforms of one-element arrays give a name to what is used again and again.
    def in_runs(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / RUN).cast("int")),
                           lambda k: F.aggregate(F.slice(pairs, k * RUN + 1, F.lit(RUN)), start, step))

    def begins(runs: Column) -> Column:
        return F.aggregate(runs, F.array(F.lit(0)), lambda known, run: F.concat(
            known, F.array(F.element_at(known, F.size(known)) + run["at"])))

    def moved(runs: Column, begin: Column) -> Column:
        return F.flatten(F.transform(runs, lambda run, k: F.transform(run["spans"], lambda span: F.struct(
            span["kind"].alias("kind"), (span["start"] + F.get(begin, k)).alias("start"),
            (span["end"] + F.get(begin, k)).alias("end"), span["value"].alias("value"), span["before"].alias("before")))))

    spans = F.transform(F.transform(F.array(pairs), in_runs),
                        lambda runs: F.transform(F.array(begins(runs)), lambda begin: moved(runs, begin))[0])[0]
    return F.when(F.size(matches) > 0, spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_check(span: Column) -> Column:
    """Whether a match of a strict pattern is valid: IP parts up to 255, the Luhn sum of cards, 8 to 15 digits in phones."""
    kind, value = span["kind"], span["value"]
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(kind == "ip", value.rlike(rf"^(?:{part}\.){{3}}{part}$"))
            .when(kind == "card", F.call_function("luhn_check", _digits(value)))
            .when(kind == "phone", F.length(_digits(value)).between(8, 15))
            .otherwise(True))


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, the valid ``base`` spans, and the ``proposed`` ones that don't overlap a base span of their kind."""
    texts = docs.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("_text"))
    patterns = {f"_{kind}": (kind, pattern) for kind, pattern in STRICT.items()}
    patterns |= {f"_more_{kind}": (kind, pattern) for kind, pattern in PROPOSED.items()}
    texts = texts.select("*", *(F.when(F.col("_text").rlike(HINTS[name]),
                                       F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).alias(name)
                                for name, (_, pattern) in patterns.items()))
    texts = texts.select(id_column, *(F.coalesce(_located(kind, pattern, "_text", name), F.array().cast(f"array<{SPAN}>"))
                                      .alias(name) for name, (kind, pattern) in patterns.items()))
    base = F.filter(F.concat(*(f"_{kind}" for kind in KINDS)), passes_check)
    more = F.concat(*(f"_more_{kind}" for kind in PROPOSED))
    return (texts.select(id_column, base.alias("base"), more.alias("_more"))
            .select(id_column, "base", F.filter("_more", lambda span: ~F.exists("base", lambda known: (
                (known["kind"] == span["kind"]) & (known["start"] < span["end"]) & (span["start"] < known["end"]))))
                    .alias("proposed")))


def votes(span: Column, strict: Column) -> dict[str, Column]:
    """What each labeler says of a span: 1 for personal data, -1 against it, 0 for no opinion."""
    kind, value, before = span["kind"], span["value"], span["before"]

    def vote(yes: Column, no: Column | None = None) -> Column:
        return F.when(yes, 1).when(F.lit(False) if no is None else no, -1).otherwise(0)

    def by_kind(choices: dict[str, Column]) -> Column:
        return reduce(lambda case, item: case.when(kind == item[0], item[1]), choices.items(),
                      F.when(F.lit(False), 0)).otherwise(0)

    n_digits = F.length(_digits(value))
    private = value.rlike(r"^(?:0|10|127|22[4-9]|2[3-5][0-9])\.|^192\.168\.")
    return {
        "pattern": vote(strict),
        "digits": by_kind({"phone": vote(n_digits.between(9, 13), ~n_digits.between(8, 15)),
                           "card": vote(n_digits == 16), "email": vote(n_digits <= 6, n_digits > 12)}),
        "gazetteer": by_kind({
            "email": vote(F.lower(value).rlike(rf"[. )\]](?:{TOP_DOMAINS.replace(' ', '|')})$")),
            "card": vote(_digits(value).rlike("^[3-6]"), _digits(value).rlike("^[0789]")),
            "ip": vote(~private, private),
            "phone": vote(value.rlike(r"^\+[1-9]|^\(?0[1-9]"), value.rlike(r"^\+0"))}),
        "context": vote(by_kind({kind: before.rlike(rf"\b(?:{cues})").cast("int") for kind, cues in CUES.items()}) == 1,
                        before.rlike(rf"\b(?:{COUNTER_CUES})[^a-z]*$")),
    }


LABELERS = ("pattern", "digits", "gazetteer", "context")


def label_probabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """For each combination of votes, with its count, the probability of personal data.

    The labelers are taken to err independently. From the majority's view on, their reliabilities and the
    probabilities are estimated from each other in turn."""
    chance = [(1 + sum(v > 0 for v in row)) / (2 + sum(v != 0 for v in row)) for row, _ in counts]
    for _ in range(rounds):
        sums = []  # for each side: its share, and how often each labeler gives each vote there
        for side in (1, 0):
            weight = [n * (p if side else 1 - p) for (_, n), p in zip(counts, chance, strict=True)]
            total = sum(weight) + 3 * SMOOTHING
            sums.append((total, [{v: (sum(w for (row, _), w in zip(counts, weight, strict=True) if row[k] == v)
                                      + SMOOTHING) / total for v in (-1, 0, 1)} for k in range(len(LABELERS))]))
        for i, (row, _) in enumerate(counts):
            yes, no = (math.log(total) + sum(math.log(by_vote[k][v]) for k, v in enumerate(row))
                       for total, by_vote in sums)
            chance[i] = 1 / (1 + math.exp(min(no - yes, 500)))
    return chance


def fit_classifier(rows: list[tuple[tuple[float, ...], float, float]], steps: int = 300) -> list[float]:
    """Weights (the last is the bias) of a logistic model of (features, target, weight) rows, by gradient ascent."""
    total = sum(n for _, _, n in rows) or 1
    weights = [0.0] * (len(rows[0][0]) + 1 if rows else 1)
    for _ in range(steps):
        slope = [-1e-3 * w for w in weights]
        for features, target, n in rows:
            features = (*features, 1.0)
            error = target - 1 / (1 + math.exp(-max(-500.0, sum(w * x for w, x in zip(weights, features, strict=True)))))
            slope = [s + n / total * error * x for s, x in zip(slope, features, strict=True)]
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, its ``base`` spans, and the ``added`` ones that the classifier takes for personal data."""
    spans = stored(find_spans(docs, id_column, text_column), "spans")
    every = spans.select(F.explode(F.concat(F.transform("base", lambda s: F.struct(s.alias("s"), F.lit(True).alias("b"))),
                                            F.transform("proposed", lambda s: F.struct(s.alias("s"), F.lit(False).alias("b")))))
                         .alias("x"))

    def features(span: Column, strict: Column) -> list[Column]:
        said = votes(span, strict)
        length = F.least(F.floor(F.length(span["value"]) / 8), F.lit(4))
        return [*(said[name] for name in LABELERS), length, *((span["kind"] == kind).cast("int") for kind in KINDS)]

    columns = features(F.col("x.s"), F.col("x.b"))
    rows = [(tuple(row)[:-1], row["n"]) for row in every.groupBy(*(c.alias(f"f{k}") for k, c in enumerate(columns)))
            .agg(F.count("*").alias("n")).collect()]
    chances = label_probabilities([(row[:len(LABELERS)], n) for row, n in rows])
    weights = fit_classifier([(row, p, n) for (row, n), p in zip(rows, chances, strict=True)])

    def accepted(span: Column) -> Column:
        return reduce(add, (F.lit(w) * x for w, x in zip(weights, features(span, F.lit(False)), strict=False)),
                      F.lit(weights[-1])) > 0

    added = F.filter("proposed", accepted) if rows else F.col("proposed")
    return spans.select(id_column, "base", added.alias("added"))


def listed(spans: Column) -> Column:
    """kind:start:end of all spans, in the order of ``KINDS`` and then of places, joined by commas."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(in_order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, store: str) -> DataFrame:
    """Counts and places of personal data in all ``documents``."""
    found = personal_data(spark.read.parquet(f"{store}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
