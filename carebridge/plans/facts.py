"""Fact extracts as jobs: visits, pickups, viral loads, program history and phones (whole history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.operators import facts
from carebridge.plans.sql_parts import HOME, LIVE_PERSON, STATE_LABEL, VL_VALUE, obs_fact_sql, with_ctes
from carebridge.sources.store import tables

# Expected-result SQL (DuckDB) for each extract, used by the tests.
VISIT_SQL = with_ctes([("home", HOME), ("f", obs_fact_sql("1410", "6, 9"))], """
SELECT CAST(encounter_datetime AS DATE) AS date_visit, CAST(value_datetime AS DATE) AS next_scheduled, uuid,
       patient_uuid, location_uuid FROM f""")

PICKUP_SQL = with_ctes([("home", HOME), ("f", obs_fact_sql("5096", "18"))], """
SELECT CAST(encounter_datetime AS DATE) AS pickup_date, CAST(value_datetime AS DATE) AS next_scheduled, uuid,
       patient_uuid, location_uuid FROM f""")

VIRAL_LOAD_SQL = with_ctes([("home", HOME), ("f", obs_fact_sql("856, 1305", "6, 9, 13, 53"))], f"""
SELECT f.uuid, {VL_VALUE} AS viral_load_value,
       CASE WHEN value_coded IS NULL THEN 'Numerico' ELSE 'Qualitativa' END AS viral_load_type,
       CAST(encounter_datetime AS DATE) AS data_cv, fm.name AS origem_result, location_uuid, patient_uuid
FROM f LEFT JOIN (SELECT DISTINCT site, form_id, name FROM encounter_form) fm
  ON fm.site = f.site AND fm.form_id = f.form_id""")

PROGRAM_SQL = with_ctes([("home", HOME), ("st", """
SELECT site, patient_id, uuid, date_enrolled, date_completed, location_id, program_id, voided AS pvoided,
       UNNEST(list_distinct(states)) AS s
FROM patient_program""")], f"""
SELECT {STATE_LABEL} AS estado, CAST(st.date_enrolled AS DATE) AS data_admissao, s.end_date AS data_saida,
       CAST(st.date_completed AS DATE) AS data_fim_tratamento, p.uuid AS patient_uuid, h.uuid AS location_uuid,
       st.uuid
FROM st JOIN home h ON h.site = st.site AND h.location_id = st.location_id
JOIN (SELECT DISTINCT site, person_id, uuid FROM person WHERE voided = 0 AND patient_voided = 0) p
  ON p.site = st.site AND p.person_id = st.patient_id
WHERE st.pvoided = 0 AND st.program_id = 2 AND s.voided = 0""")

PHONE_SQL = with_ctes([("home", HOME)], f"""
SELECT p.uuid AS patient_uuid, 'telefone' AS person_attribute_type, a.value, h.uuid AS location_uuid
FROM (SELECT DISTINCT * FROM person_attribute) a
JOIN ({LIVE_PERSON}) p ON p.site = a.site AND p.person_id = a.person_id
JOIN home h ON h.site = a.site
WHERE a.person_attribute_type_id = 9 AND a.voided = 0 AND a.value IS NOT NULL AND rtrim(a.value) <> ''""")



def visit_extract(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    return facts.visits(tables(spark, store), book)


def drug_pickup_extract(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    return facts.drug_pickups(tables(spark, store), book)


def viral_load_extract(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    return facts.viral_loads(tables(spark, store), book)


def program_history_extract(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    return facts.program_history(tables(spark, store), book)


def phone_extract(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    return facts.phones(tables(spark, store), book)
