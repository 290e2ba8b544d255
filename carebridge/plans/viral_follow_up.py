"""Whether patients with an unsuppressed viral load were tested again, and with what result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import date_lit
from carebridge.operators import facts
from carebridge.plans.patient_index import DEFAULT_AS_OF
from carebridge.plans.sql_parts import fact_ctes, with_ctes
from carebridge.sources.store import tables


def unsuppressed_follow_up(spark: SparkSession, store, as_of=DEFAULT_AS_OF, threshold: float = 1000.0,
                           book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One row per unbroken run of unsuppressed results of a patient at a site, and the suppressed result that ended it.

    Several results of one day count as one: a number wins over a coded result, then the smallest uuid. Results that are
    neither a number nor a known code are left out."""
    value = F.col("viral_load_value")
    number = value.try_cast("double")
    rated = F.when((number < threshold) | value.isin(list(book.viral_load_labels.values())), True).when(number >= threshold, False)
    patient = ["location_uuid", "patient_uuid"]
    # One row per day bounds a patient's window, however often the day was recorded.
    days = (facts.viral_loads(tables(spark, store), book).where(F.col("data_cv") < date_lit(as_of))
            .withColumn("suppressed", rated).where("suppressed IS NOT NULL").groupBy(*patient, "data_cv")
            .agg(F.min(F.struct((F.col("viral_load_type") != "Numerico").alias("coded"), "uuid", "suppressed")).alias("best"))
            .select(*patient, "data_cv", "best.suppressed"))
    # A run and the suppressed result that ends it follow the same number of suppressed results.
    before = Window.partitionBy(*patient).orderBy("data_cv").rowsBetween(Window.unboundedPreceding, -1)
    runs = days.withColumn("run", F.count(F.when(F.col("suppressed"), 1)).over(before)).groupBy(*patient, "run").agg(
        F.min(F.when(~F.col("suppressed"), F.col("data_cv"))).alias("first_date"),
        F.max(F.when(~F.col("suppressed"), F.col("data_cv"))).alias("last_date"),
        F.count(F.when(~F.col("suppressed"), 1)).alias("results"),
        F.max(F.when(F.col("suppressed"), F.col("data_cv"))).alias("suppressed_on"))
    status = F.when(F.col("suppressed_on").isNotNull(), "suppressed").when(F.col("results") > 1, "unsuppressed").otherwise("waiting")
    return runs.where("results > 0").select(*patient, "first_date", "last_date", "results", "suppressed_on", status.alias("status"))


_LABELS = ", ".join(f"'{label}'" for label in DEFAULT_CODEBOOK.viral_load_labels.values())
UNSUPPRESSED_FOLLOW_UP_SQL = with_ctes(fact_ctes() + [("rated", f"""
SELECT location_uuid, patient_uuid, data_cv, TRY_CAST(viral_load_value AS DOUBLE) >= 1000 AS high
FROM (SELECT *, row_number() OVER (PARTITION BY location_uuid, patient_uuid, data_cv
                                   ORDER BY viral_load_type <> 'Numerico', uuid) AS place FROM vls
      WHERE data_cv < DATE '2022-04-01' AND (TRY_CAST(viral_load_value AS DOUBLE) IS NOT NULL OR viral_load_value IN ({_LABELS})))
WHERE place = 1"""), ("highs", """
SELECT a.location_uuid, a.patient_uuid, a.data_cv,
       (SELECT min(b.data_cv) FROM rated b WHERE b.location_uuid = a.location_uuid AND b.patient_uuid = a.patient_uuid
          AND b.data_cv > a.data_cv AND b.high IS NOT TRUE) AS suppressed_on
FROM rated a WHERE a.high""")], """
SELECT location_uuid, patient_uuid, min(data_cv) AS first_date, max(data_cv) AS last_date, count(*) AS results, suppressed_on,
       CASE WHEN suppressed_on IS NOT NULL THEN 'suppressed' WHEN count(*) > 1 THEN 'unsuppressed' ELSE 'waiting' END AS status
FROM highs GROUP BY location_uuid, patient_uuid, suppressed_on""")
