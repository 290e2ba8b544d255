"""Release of patient outcomes for research, without names or ids and without small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.plans.analytics import age_band, sex_group
from carebridge.plans.patient_index import DEFAULT_AS_OF, patient_master
from carebridge.plans.sql_parts import index_ctes, with_ctes
from carebridge.session import stored

TRAITS = ["sex", "age_band", "start_year"]


def research_extract(spark: SparkSession, store, as_of=DEFAULT_AS_OF, k: int = 5,
                     book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One row per released patient: site, sex, age band, start year and status.

    A patient keeps the site when at least ``k`` patients of the site share sex, age band and start year. The others are
    pooled over all sites: groups of at least ``k`` go out without the site, smaller ones stay in.
    """
    index = patient_master(spark, store, as_of, book)
    status = F.when(F.col("dead") == 1, "dead").otherwise(F.coalesce("programa_tarv", "activo_33_dia"))
    patients = stored(index.select("location_uuid", sex_group().alias("sex"), age_band().alias("age_band"),
                                   F.year("data_inicio_tarv").alias("start_year"), status.alias("status")), "research")
    groups = patients.groupBy("location_uuid", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    small = groups.where(F.col("n") < k)
    pooled = small.groupBy(*TRAITS).agg(F.sum("n").alias("pool")).where(F.col("pool") >= k)
    released = (groups.where(F.col("n") >= k).select("location_uuid", *TRAITS, F.col("location_uuid").alias("shown"))
                .unionByName(small.join(pooled, TRAITS, "left_semi")
                             .select("location_uuid", *TRAITS, F.lit(None).cast("string").alias("shown"))))
    return patients.join(released, ["location_uuid", *TRAITS]).select(
        F.col("shown").alias("location_uuid"), *TRAITS, "status")


# Expected-result SQL (DuckDB) at the default parameters.
RESEARCH_EXTRACT_SQL = with_ctes(index_ctes() + [("p", """
SELECT location_uuid,
       CASE WHEN upper(trim(gender)) IN ('F', 'M') THEN upper(trim(gender)) ELSE 'U' END AS sex,
       CASE WHEN idade_actual IS NULL OR idade_actual < 0 THEN 'unknown' WHEN idade_actual <= 14 THEN '0-14'
            WHEN idade_actual <= 24 THEN '15-24' WHEN idade_actual <= 49 THEN '25-49' ELSE '50+' END AS age_band,
       CAST(year(data_inicio_tarv) AS INTEGER) AS start_year,
       CASE WHEN dead = 1 THEN 'dead' ELSE coalesce(programa_tarv, activo_33_dia) END AS status
FROM idx"""), ("n", "SELECT *, count(*) OVER (PARTITION BY location_uuid, sex, age_band, start_year) AS n FROM p"),
    ("rest", "SELECT *, count(*) OVER (PARTITION BY sex, age_band, start_year) AS pool FROM n WHERE n < 5")], """
SELECT location_uuid, sex, age_band, start_year, status FROM n WHERE n >= 5
UNION ALL SELECT NULL, sex, age_band, start_year, status FROM rest WHERE pool >= 5""")
