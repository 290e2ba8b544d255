"""Patients who move between clinics: dossiers for the receiving clinic, and moves that nobody recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.plans.history import central_history
from carebridge.plans.identity import person_records, transfer_linkage
from carebridge.plans.later_extract import later_extract_refresh, merged_sources
from carebridge.plans.patient_index import DEFAULT_AS_OF
from carebridge.session import fresh_folder, stored
from carebridge.sources import central
from carebridge.sources.store import tables


def transfer_dossiers(spark: SparkSession, store, target_root: str | None = None,
                      book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """For each transfer that another clinic received, the patient's treatment history at the old clinic.

    The central fact tables below ``target_root`` (by default a new folder) are brought up to date with the later extract, and
    the histories are read from them. The table ``transfer_dossier`` holds each receiving clinic's dossiers in files of its own.
    """
    src = tables(spark, store)
    target_root = target_root or fresh_folder(spark, "dossiers")
    later_extract_refresh(spark, src, target_root, book)
    people = src["person"].select(F.col("site").alias("out_site"), F.col("person_id").alias("out_patient_id"),
                                  F.col("uuid").alias("patient_uuid")).distinct()
    # Most transfers are recorded at both clinics only in the later extract.
    merged = merged_sources(src, ("patient_program_later",))
    received = transfer_linkage(spark, merged, book=book).where("to_site IS NOT NULL").select(
        F.col("to_site").alias("in_site"), F.col("to_person_id").alias("in_patient_id"),
        F.col("transfer_in_date").alias("in_date"), F.col("from_site").alias("out_site"),
        F.col("from_person_id").alias("out_patient_id"))
    received = stored(received.join(people, ["out_site", "out_patient_id"]).drop("out_patient_id"), "received")
    event = F.struct("event_date", "kind", "ref_uuid", "detail")  # in the order of the dossier
    histories = central_history(spark, target_root, received).groupBy("patient_uuid").agg(
        F.sort_array(F.collect_list(event)).alias("events"))
    events = F.coalesce("events", F.array().cast(histories.schema["events"].dataType))
    dossiers = received.join(histories, "patient_uuid", "left").select(
        "in_site", "in_patient_id", "in_date", "out_site", "patient_uuid",
        F.transform(events, lambda e: F.struct(e["kind"].alias("kind"), e["event_date"].alias("event_date"),
                                               e["detail"].alias("detail"), e["ref_uuid"].alias("ref_uuid"))).alias("history"))
    path = central.table_path(target_root, "transfer_dossier")
    central.replace_sites(dossiers, path, "in_site", ("in_patient_id",))
    return central.read_table(spark, path)


def unrecorded_transfers(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Records that count as lost although the person is alive and in care at another clinic, with the record there.

    Of several clinics the one with the latest booked date is shown; ties go to the lowest site uuid, then patient id."""
    records = person_records(spark, store, as_of, book)
    # The time until a fixed far date is least for the latest booked date.
    wait = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("next_ts")
    place = F.struct(wait.alias("wait"), "location_uuid", F.col("patientid"))
    in_care = (records.where("active").groupBy("person", "location_uuid").agg(F.min(place).alias("place"))
               .groupBy("person").agg(F.sort_array(F.collect_list("place")).alias("places")))  # at most one per clinic
    alive = records.groupBy("person").agg(F.max("dead").alias("any_dead")).where("any_dead = 0")
    transferred = book.state_labels[book.transfer_out_state]
    lost = records.where((F.col("activo_33_dia") == book.lost_label)
                         & (F.col("exit_label").isNull() | (F.col("exit_label") != transferred)))
    elsewhere = F.filter("places", lambda p: p["location_uuid"] != F.col("location_uuid"))
    return (lost.join(alive, "person").join(in_care, "person").withColumn("now", F.get(elsewhere, F.lit(0)))
            .where("now IS NOT NULL").select(
                "location_uuid", "patientid", F.col("exit_label").alias("programa_tarv"),
                F.to_date("next_ts").alias("last_booked"), F.col("now.location_uuid").alias("current_location_uuid"),
                F.col("now.patientid").alias("current_patientid")))
