"""Predictive scores trained with Spark ML: risk of missing the next pickup, and chance that the next viral load
is suppressed.

Features are built per event from each patient's own earlier events (running counts and the previous event),
carried across month buckets, so no pairs of events are formed and a long history is spread over many tasks. Models are logistic regressions trained on a split by
patient (held-out patients measure the score's AUC), then applied to every current patient.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import date_lit
from carebridge.operators import facts
from carebridge.operators.sequences import prefix_state
from carebridge.plans.care_gaps import missed_pickup_rows
from carebridge.plans.patient_index import patient_master
from carebridge.session import stored
from carebridge.sources.store import tables

DEFAULT_AS_OF = "2022-04-01"
PATIENT = ["location_uuid", "patient_uuid"]


def _holdout(df: DataFrame, seed: int, fraction: float) -> F.Column:
    # A patient is in the held-out set when a seeded hash of its identity falls below the fraction.
    h = F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in PATIENT])) % 10000
    return h < int(fraction * 10000)


def _fit(train: DataFrame, test: DataFrame, features: list[str], label: str, seed: int):
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=20, regParam=0.01),
    ])
    model = pipeline.fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction")
    scored = model.transform(test)
    auc = evaluator.evaluate(scored) if scored.select(label).distinct().count() > 1 else None
    return model, auc


def pickup_features(pickups: DataFrame, as_of, grace_days: int) -> DataFrame:
    """Per pickup: its history features and, when the outcome is known by ``as_of``, whether it was missed.

    Running counts and the previous pickup's lateness are carried per month bucket (``prefix_state``), so a
    patient with a very long history is spread over many tasks."""
    pickups = pickups.where(F.col("pickup_date") <= date_lit(as_of))
    missed = missed_pickup_rows(pickups, as_of, grace_days).select("uuid", "days_late", "missed")
    p = pickups.join(missed, "uuid", "left")
    p = prefix_state(p, PATIENT, "pickup_date", ["pickup_date", "uuid"],
                     sums={"prior_pickups": F.lit(1), "prior_missed": F.coalesce(F.col("missed").cast("int"), F.lit(0))},
                     lasts={"last_late": F.struct(F.col("days_late"))})
    first = pickups.groupBy(*PATIENT).agg(F.min("pickup_date").alias("first_pickup"))
    p = p.join(first, PATIENT)
    known = F.col("next_scheduled").isNotNull() & (F.date_add("next_scheduled", grace_days) < date_lit(as_of))
    return p.select(
        *PATIENT, "uuid", "pickup_date", "next_scheduled",
        F.col("prior_pickups").cast("double"), F.col("prior_missed").cast("double"),
        F.coalesce(F.col("last_late.days_late"), F.lit(0)).cast("double").alias("previous_days_late"),
        F.coalesce(F.datediff("next_scheduled", "pickup_date"), F.lit(0)).cast("double").alias("booked_days"),
        F.datediff("pickup_date", "first_pickup").cast("double").alias("days_in_care"),
        F.when(known, F.col("missed").cast("double")).alias("label"))


PICKUP_FEATURES = ["prior_pickups", "prior_missed", "previous_days_late", "booked_days", "days_in_care"]


def interruption_risk_model(spark: SparkSession, store, as_of=DEFAULT_AS_OF, grace_days: int = 28, seed: int = 7,
                            holdout: float = 0.2, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Risk that each active patient misses the next booked return by more than the grace period, scored from the
    latest pickup's history features; model_auc is measured on held-out patients."""
    src = tables(spark, store)
    feats = stored(pickup_features(facts.drug_pickups(src, book), as_of, grace_days), "pickup-features")
    labelled = feats.where(F.col("label").isNotNull())
    test_rows = _holdout(labelled, seed, holdout)
    model, auc = _fit(labelled.where(~test_rows), labelled.where(test_rows), PICKUP_FEATURES, "label", seed)
    active = (patient_master(spark, src, as_of, book).where(F.col("activo_33_dia") == book.active_label)
              .select("location_uuid", F.col("uuid").alias("patient_uuid")))
    # Each patient's latest pickup, picked by aggregation (partial per task) rather than a window.
    cols = ["pickup_date", "next_scheduled", *PICKUP_FEATURES]
    latest = (feats.groupBy(*PATIENT).agg(F.max_by(F.struct(*cols), F.struct("pickup_date", "uuid")).alias("l"))
              .select(*PATIENT, *[F.col(f"l.{c}").alias(c) for c in cols])
              .join(active, PATIENT, "left_semi"))
    scored = model.transform(latest)
    return scored.select(*PATIENT, F.col("pickup_date").alias("last_pickup"), "next_scheduled",
                         vector_to_array("probability")[1].alias("risk"),
                         F.lit(auc).cast("double").alias("model_auc"))


def viral_load_features(src, as_of, book: Codebook) -> DataFrame:
    """Per viral-load result and other event up to ``as_of``: suppression label and features from the patient's results,
    pickups and visits of earlier days (running counts over the patient's days)."""
    vl = facts.viral_loads(src, book)
    number = F.col("viral_load_value").try_cast("double")
    labels = list(book.viral_load_labels.values())
    suppressed = F.when(number.isNotNull(), (number < 1000).cast("double")).when(
        F.col("viral_load_value").isin(labels), F.lit(1.0))
    results = vl.select(*PATIENT, F.col("data_cv").alias("d"), F.lit(0).alias("kind"), "uuid",
                        suppressed.alias("label"), F.log10(F.greatest(number, F.lit(0.0)) + 1).alias("log_value"))
    pick = facts.drug_pickups(src, book).select(*PATIENT, F.col("pickup_date").alias("d"), F.lit(1).alias("kind"))
    vis = facts.visits(src, book).select(*PATIENT, F.col("date_visit").alias("d"), F.lit(2).alias("kind"))
    events = results.unionByName(pick, allowMissingColumns=True).unionByName(vis, allowMissingColumns=True)
    events = events.where(F.col("d") <= date_lit(as_of))
    labelled = (F.col("kind") == 0) & F.col("label").isNotNull()
    days = events.groupBy(*PATIENT, "d").agg(
        *(F.count(F.when(F.col("kind") == kind, 1)).alias(f"n{kind}") for kind in range(3)),
        F.max_by(F.when(labelled, F.struct("label", "log_value")), F.when(labelled, F.col("uuid"))).alias("last"))
    before = prefix_state(
        days, PATIENT, "d", ["d"],
        sums={"prior_results": F.col("n0"), "prior_pickups": F.col("n1"), "prior_visits": F.col("n2")},
        lasts={"prev": F.col("last")}).select(*PATIENT, "d", "prior_results", "prior_pickups", "prior_visits", "prev")
    return events.join(before, [*PATIENT, "d"]).select(
        *PATIENT, "uuid", "d", "kind", "label", "log_value",
        F.coalesce(F.col("prev.label"), F.lit(-1.0)).alias("previous_suppressed"),
        F.coalesce(F.col("prev.log_value"), F.lit(0.0)).alias("previous_log_value"),
        F.col("prior_results").cast("double"), F.col("prior_pickups").cast("double"),
        F.col("prior_visits").cast("double"))


VL_FEATURES = ["previous_suppressed", "previous_log_value", "prior_results", "prior_pickups", "prior_visits"]


def viral_suppression_model(spark: SparkSession, store, as_of=DEFAULT_AS_OF, seed: int = 11, holdout: float = 0.2,
                            book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Chance that each tested patient's next viral-load result is suppressed, from earlier results, pickups and
    visits; model_auc is measured on held-out patients."""
    src = tables(spark, store)
    feats = stored(viral_load_features(src, as_of, book), "viral-load-features")
    labelled = feats.where((F.col("kind") == 0) & F.col("label").isNotNull())
    test_rows = _holdout(labelled, seed, holdout)
    model, auc = _fit(labelled.where(~test_rows), labelled.where(test_rows), VL_FEATURES, "label", seed)
    # Current state per patient, as for a next result: counts over all events and the latest labelled result.
    counts = feats.groupBy(*PATIENT).agg(
        F.count(F.when(F.col("kind") == 0, 1)).cast("double").alias("prior_results"),
        F.count(F.when(F.col("kind") == 1, 1)).cast("double").alias("prior_pickups"),
        F.count(F.when(F.col("kind") == 2, 1)).cast("double").alias("prior_visits"))
    last = labelled.groupBy(*PATIENT).agg(
        F.max_by(F.struct("label", "log_value", "d"), F.struct("d", "uuid")).alias("last"))
    state = counts.join(last, PATIENT).select(
        *PATIENT, F.coalesce(F.col("last.label"), F.lit(-1.0)).alias("previous_suppressed"),
        F.coalesce(F.col("last.log_value"), F.lit(0.0)).alias("previous_log_value"),
        "prior_results", "prior_pickups", "prior_visits", F.col("last.d").alias("last_result_date"))
    scored = model.transform(state)
    return scored.select(*PATIENT, "last_result_date",
                         vector_to_array("probability")[1].alias("probability_suppressed"),
                         F.lit(auc).cast("double").alias("model_auc"))
