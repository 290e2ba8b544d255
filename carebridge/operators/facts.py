"""Fact extracts: visits, drug pickups, viral loads, program history and phones, for all sites at once.

Observations are filtered by concept and joined to their encounters on (site, encounter_id); exported copies of
rows are identical, so the joined rows are deduplicated in place (the grouping keys include the join keys, so no
extra shuffle is needed). Home locations and forms are fixed-size lookups and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.labels import state_label, viral_load_type, viral_load_value
from carebridge.functions.text import is_blank
from carebridge.operators.common import persons
from carebridge.operators.registry import home_keys
from carebridge.sources.tables import SourceTables


def encounter_observations(src: SourceTables, concepts, types, book: Codebook = DEFAULT_CODEBOOK,
                           home: DataFrame | None = None) -> DataFrame:
    """Live observations of ``concepts`` in live home-location encounters of ``types`` of live persons.

    One row per observation, with its encounter's time, patient, form and the person and location uuids.
    """
    home = home if home is not None else home_keys(src, book)
    enc = (src["encounter"].where((F.col("voided") == 0) & F.col("encounter_type").isin(list(types)))
           .select("site", "encounter_id", "patient_id", "encounter_type", "encounter_datetime",
                   "location_id", "form_id")
           .join(home, ["site", "location_id"]))
    obs = (src["obs"].where((F.col("voided") == 0) & F.col("concept_id").isin(list(concepts)))
           .select("site", "encounter_id", "obs_id", "uuid", "concept_id", "value_coded",
                   "value_datetime", "value_numeric"))
    joined = obs.join(enc, ["site", "encounter_id"]).distinct()
    people = persons(src, live=True, columns=(F.col("uuid").alias("patient_uuid"),))
    return joined.join(people, ["site", "patient_id"])


def fact_base(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """The observation rows of all three encounter-based fact tables (visits, pickups, viral loads) in one pass.

    A nightly load scans and joins the observation table once with this, stages the result, and derives the
    three tables from it instead of scanning the largest table three times.
    """
    concepts = [book.next_visit_concept, book.next_pickup_concept, *book.viral_load_concepts]
    types = sorted({*book.consultation_types, book.pickup_type, *book.viral_load_types})
    return encounter_observations(src, concepts, types, book)


def _from_base(base: DataFrame | None, src: SourceTables, concepts, types, book: Codebook) -> DataFrame:
    if base is None:
        return encounter_observations(src, concepts, types, book)
    return base.where(F.col("concept_id").isin(list(concepts)) & F.col("encounter_type").isin(list(types)))


def visits(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK, base: DataFrame | None = None) -> DataFrame:
    """Every consultation's next-consultation observation: visit date, booked date, uuids."""
    eo = _from_base(base, src, [book.next_visit_concept], book.consultation_types, book)
    return eo.select(F.to_date("encounter_datetime").alias("date_visit"),
                     F.to_date("value_datetime").alias("next_scheduled"),
                     "uuid", "patient_uuid", "location_uuid")


def drug_pickups(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK, *, with_site: bool = False,
                 base: DataFrame | None = None) -> DataFrame:
    """Every pharmacy pickup's next-pickup observation: pickup date, booked date, uuids."""
    eo = _from_base(base, src, [book.next_pickup_concept], [book.pickup_type], book)
    extra = ["site", "patient_id", "encounter_datetime"] if with_site else []
    return eo.select(F.to_date("encounter_datetime").alias("pickup_date"),
                     F.to_date("value_datetime").alias("next_scheduled"),
                     "uuid", "patient_uuid", "location_uuid", *extra)


def viral_loads(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK, base: DataFrame | None = None) -> DataFrame:
    """Every numeric or coded viral-load result, dated by its encounter, with the form name as origin."""
    eo = _from_base(base, src, book.viral_load_concepts, book.viral_load_types, book)
    forms = F.broadcast(src["encounter_form"].select("site", "form_id", F.col("name").alias("origem_result"))
                        .dropDuplicates(["site", "form_id"]))
    eo = eo.join(forms, ["site", "form_id"], "left")
    return eo.select("uuid",
                     viral_load_value(F.col("value_numeric"), F.col("value_coded"), book).alias("viral_load_value"),
                     viral_load_type(F.col("value_coded"), book).alias("viral_load_type"),
                     F.to_date("encounter_datetime").alias("data_cv"),
                     "origem_result", "location_uuid", "patient_uuid")


def program_history(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One row per live state of each live therapy-program enrolment at the home location."""
    home = home_keys(src, book)
    prog = (src["patient_program"]
            .where((F.col("voided") == 0) & (F.col("program_id") == book.art_program))
            .join(home, ["site", "location_id"]))
    # Exact repeats inside a state list count once; array_distinct removes them without a shuffle.
    states = (prog.select("site", "patient_id", "uuid", "date_enrolled", "date_completed", "location_uuid",
                          F.explode(F.array_distinct("states")).alias("s"))
              .where(F.col("s.voided") == 0))
    people = persons(src, live=True, patient=True, columns=(F.col("uuid").alias("patient_uuid"),))
    rows = states.join(people, ["site", "patient_id"])
    return rows.select(state_label(F.col("s.state"), book).alias("estado"),
                       F.to_date("date_enrolled").alias("data_admissao"),
                       F.col("s.end_date").alias("data_saida"),
                       F.to_date("date_completed").alias("data_fim_tratamento"),
                       "patient_uuid", "location_uuid", "uuid")


def phones(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Every live, non-blank phone attribute of a live person, tagged with the site's home location."""
    home = home_keys(src, book).select("site", "location_uuid")
    attrs = (src["person_attribute"]
             .where((F.col("person_attribute_type_id") == book.phone_attribute_type) & (F.col("voided") == 0)
                    & ~is_blank(F.col("value")))
             .select("site", F.col("person_id").alias("patient_id"), "person_attribute_id", "value")
             .distinct())
    people = persons(src, live=True, columns=(F.col("uuid").alias("patient_uuid"),))
    rows = attrs.join(people, ["site", "patient_id"]).join(home, "site")
    return rows.select("patient_uuid", F.lit(book.phone_attribute_label).alias("person_attribute_type"),
                       "value", "location_uuid")
