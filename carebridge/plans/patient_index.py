"""The central patient index: one row per therapy patient and site, with demographics, start date, retention,
exit state and death, plus the staged extract it is loaded from.

Every component is reduced to one row per (site, patient) before the components are joined, so the joins are
co-partitioned on that key and no hot patient can skew them; home locations are broadcast (one row per site).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import PATIENT_DATE_FORMAT, age_years, patient_text
from carebridge.functions.text import full_name, padded_identifier, repair_text
from carebridge.operators import cohort
from carebridge.operators.common import persons
from carebridge.operators.demographics import current_demographics
from carebridge.operators.registry import home_keys
from carebridge.plans.sql_parts import patient_ctes, patient_index_select, patient_index_sql, with_ctes
from carebridge.sources import central
from carebridge.sources.store import tables

DEFAULT_AS_OF = "2022-04-01"

PATIENT_COLUMNS = (
    "patientid", "uuid", "given_name", "middle_name", "family_name", "full_name", "birth_date", "gender",
    "idade_actual", "programa_tarv", "activo_33_dia", "dead", "death_date", "cause_of_death", "identifier",
    "distrito", "bairro", "ponto_referencia", "consentimento", "data_inicio_tarv", "location_uuid",
)

# The raw tables that the index reads and that grow with the number of patients.
PATIENT_TABLES = ("person", "person_name", "person_address", "patient_identifier", "encounter", "obs", "patient_program")

# Expected-result SQL (DuckDB) at the default parameters.
PATIENT_INDEX_SQL = patient_index_sql(DEFAULT_AS_OF)
PATIENT_EXTRACT_SQL = with_ctes(patient_ctes(DEFAULT_AS_OF) + [("idx", patient_index_select(DEFAULT_AS_OF))], """
SELECT patientid AS patient_id, identifier AS "NID", full_name AS "NomeCompleto", given_name, middle_name, gender,
       family_name, strftime(birth_date, '%d/%m/%Y') AS birthdate, idade_actual,
       strftime(data_inicio_tarv, '%d/%m/%Y') AS data_inicio, distrito AS "Distrito", address2 AS "Padministrativo",
       address6 AS "Localidade", bairro AS "Bairro", ponto_referencia AS "PontoReferencia", telefone,
       activo_33_dia AS estado, programa_tarv AS state, CASE WHEN dead = 1 THEN '1' ELSE '' END AS death,
       cause_of_death, strftime(death_date, '%d/%m/%Y') AS death_date, uuid, location_uuid AS location
FROM idx""")
PATIENTS_BY_SITE_SQL = with_ctes(patient_ctes(DEFAULT_AS_OF) + [("idx", patient_index_select(DEFAULT_AS_OF))], """
SELECT patientid, uuid, full_name, birth_date, gender, idade_actual, programa_tarv, activo_33_dia, dead, identifier,
       data_inicio_tarv, location_uuid
FROM idx WHERE location_uuid = (SELECT min(uuid) FROM home)""")

EXTRACT_COLUMNS = (
    "patient_id", "NID", "NomeCompleto", "given_name", "middle_name", "gender", "family_name", "birthdate",
    "idade_actual", "data_inicio", "Distrito", "Padministrativo", "Localidade", "Bairro", "PontoReferencia",
    "telefone", "estado", "state", "death", "cause_of_death", "death_date", "uuid", "location",
)


def patient_profile(src, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK, *,
                    grace_days: int | None = None, extract: bool = False) -> DataFrame:
    """All facts of the index per (site, patient_id), typed, with text repaired."""
    grace = book.grace_days if grace_days is None else grace_days
    home = home_keys(src, book)
    keys = ["site", "patient_id"]
    # Signals and exit states skip their own live-patient check: the inner join with live patients below does it.
    sig = cohort.patient_signals(src, as_of, book, home=home, restrict=False)
    sig = cohort.with_retention(cohort.with_start(sig), as_of, grace, book)
    cohort_rows = sig.where(F.col("start_ts").isNotNull()).select(
        *keys, "start_ts", "start_source", "next_ts", "days_late", "status")
    people = persons(src, patient=True, columns=("uuid", "gender", "birthdate"))
    demo = current_demographics(src, phone=extract, book=book).withColumnRenamed("person_id", "patient_id")
    exits = cohort.open_exit_state(src, as_of, book, home=home, restrict=False).select(
        *keys, F.col("label").alias("exit_label"))
    deaths = cohort.cause_of_death(src, book).withColumnRenamed("person_id", "patient_id").select(
        *keys, "cause", "death_date")
    df = (cohort_rows.join(people, keys)
          .join(demo, keys, "left")
          .join(exits, keys, "left")
          .join(deaths, keys, "left")
          .join(home.select("site", "location_uuid"), "site"))
    repaired = ["given_name", "middle_name", "family_name", "county_district", "address5", "address1"]
    if extract:
        repaired += ["address2", "address6", "telefone"]
    df = df.withColumns({c: repair_text(F.col(c)) for c in repaired})
    return df.withColumns({
        "full_name": full_name("given_name", "middle_name", "family_name"),
        "idade_actual": age_years("birthdate", as_of),
        "activo_33_dia": F.coalesce(F.col("status"), F.lit(book.lost_label)),
        "dead": F.when(F.col("cause").isNotNull(), 1).otherwise(0),
        "data_inicio_tarv": F.to_date("start_ts"),
    })


def patient_master(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK,
                   grace_days: int | None = None) -> DataFrame:
    """The central patient index as of ``as_of``: one row per site and therapy patient."""
    df = patient_profile(tables(spark, store), as_of, book, grace_days=grace_days)
    return df.select(
        F.col("patient_id").alias("patientid"), "uuid", "given_name", "middle_name", "family_name", "full_name",
        F.col("birthdate").alias("birth_date"), "gender", "idade_actual",
        F.col("exit_label").alias("programa_tarv"), "activo_33_dia", "dead", "death_date",
        F.col("cause").alias("cause_of_death"), padded_identifier("identifier").alias("identifier"),
        F.col("county_district").alias("distrito"), F.col("address5").alias("bairro"),
        F.col("address1").alias("ponto_referencia"), F.lit("").alias("consentimento"), "data_inicio_tarv",
        "location_uuid")


def patient_extract(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK,
                    grace_days: int | None = None) -> DataFrame:
    """The staged per-site extract the index is loaded from: text dates, a raw death flag, and the phone and
    extra address fields that the index drops."""
    df = patient_profile(tables(spark, store), as_of, book, grace_days=grace_days, extract=True)
    return df.select(
        "patient_id", padded_identifier("identifier").alias("NID"), F.col("full_name").alias("NomeCompleto"),
        "given_name", "middle_name", "gender", "family_name", patient_text("birthdate").alias("birthdate"),
        "idade_actual", patient_text("data_inicio_tarv").alias("data_inicio"),
        F.col("county_district").alias("Distrito"), F.col("address2").alias("Padministrativo"),
        F.col("address6").alias("Localidade"), F.col("address5").alias("Bairro"),
        F.col("address1").alias("PontoReferencia"), "telefone", F.col("activo_33_dia").alias("estado"),
        F.col("exit_label").alias("state"), F.when(F.col("dead") == 1, "1").otherwise("").alias("death"),
        F.col("cause").alias("cause_of_death"), patient_text("death_date").alias("death_date"), "uuid",
        F.col("location_uuid").alias("location"))


def conform_patient(staged: DataFrame) -> DataFrame:
    """Map the staged extract onto the index columns: parse the text dates, turn the death flag into 0/1, set an
    empty consent and drop the phone and extra address fields."""
    def parse(c):
        return F.try_to_date(F.col(c), PATIENT_DATE_FORMAT)
    return staged.select(
        F.col("patient_id").alias("patientid"), "uuid", "given_name", "middle_name", "family_name",
        F.col("NomeCompleto").alias("full_name"), parse("birthdate").alias("birth_date"), "gender",
        F.col("idade_actual").cast("int"), F.col("state").alias("programa_tarv"),
        F.col("estado").alias("activo_33_dia"), F.when(F.col("death") == "1", 1).otherwise(0).alias("dead"),
        parse("death_date").alias("death_date"), "cause_of_death", F.col("NID").alias("identifier"),
        F.col("Distrito").alias("distrito"), F.col("Bairro").alias("bairro"),
        F.col("PontoReferencia").alias("ponto_referencia"), F.lit("").alias("consentimento"),
        parse("data_inicio").alias("data_inicio_tarv"), F.col("location").alias("location_uuid"))


def central_patients(spark: SparkSession, target_root: str, site_uuid: str) -> DataFrame:
    """One site's rows of the loaded patient index; only the site's own files are read."""
    index = central.read_table(spark, central.table_path(target_root, "patient"))
    return index.where(F.col("location_uuid") == F.lit(site_uuid))


def patients_by_site(spark: SparkSession, store, site_uuid: str | None = None, as_of=DEFAULT_AS_OF,
                     book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One site's rows of the index, selected by its home location uuid (by default the smallest home uuid).

    The site is looked up first, so the scans of all tables read its rows only. An unknown uuid gives no rows.
    """
    src = tables(spark, store)
    homes = {r.location_uuid: r.site for r in home_keys(src, book).collect()}  # one row per site
    if site_uuid is None:
        site_uuid = min(homes, default=None)
    of_site = F.col("site") == F.lit(homes.get(site_uuid))
    index = patient_master(spark, src.filtered(**{name: of_site for name in PATIENT_TABLES}), as_of, book)
    return index.where(F.col("location_uuid") == F.lit(site_uuid)).select("patientid", "uuid", "full_name", "birth_date", "gender", "idade_actual", "programa_tarv",
                        "activo_33_dia", "dead", "identifier", "data_inicio_tarv", "location_uuid")
