"""Record linkage across sites: candidate duplicate persons, identity clusters, and transfer matching.

Candidate duplicates are equal on a normalised key (given and family name, birthdate, sex); the join is an
equi-join on that key. Clusters never materialise all pairs: each key group and each shared identifier links
its members to the group's smallest member (a star), and connected components are found by
alternating star operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.text import name_key, normalise_identifier
from carebridge.operators.components import connected_components
from carebridge.operators.demographics import current_demographics
from carebridge.plans.patient_index import DEFAULT_AS_OF, patient_profile
from carebridge.plans.sql_parts import DEMOGRAPHICS, repaired, with_ctes
from carebridge.session import fresh_folder, stored
from carebridge.sources.store import tables

MATCH_KEY = ["given_name", "family_name", "birthdate", "sex"]


def match_keys(src) -> DataFrame:
    """(site, person_id) of live persons with their normalised matching key; persons lacking a name part or a
    real birthdate are left out."""
    people = (src["person"].where(F.col("voided") == 0)
              .select("site", "person_id", "birthdate", F.upper(F.trim("gender")).alias("sex")).distinct())
    names = current_demographics(src).select(
        "site", "person_id", name_key(F.col("given_name")).alias("given_name"),
        name_key(F.col("family_name")).alias("family_name"))
    keyed = people.join(names, ["site", "person_id"])
    return keyed.where(F.col("given_name").isNotNull() & F.col("family_name").isNotNull()
                       & (F.col("given_name") != "") & (F.col("family_name") != "")
                       & F.col("birthdate").isNotNull() & (F.col("birthdate") != F.lit("1900-01-01").cast("date"))
                       & F.col("sex").isNotNull())


def cross_site_duplicates(spark: SparkSession, store) -> DataFrame:
    """Pairs of records at two different sites (site_a < site_b) with equal matching keys."""
    keys = match_keys(tables(spark, store))
    a = keys.select(F.col("site").alias("site_a"), F.col("person_id").alias("person_id_a"), *MATCH_KEY)
    b = keys.select(F.col("site").alias("site_b"), F.col("person_id").alias("person_id_b"), *MATCH_KEY)
    pairs = a.join(b, MATCH_KEY).where(F.col("site_a") < F.col("site_b"))
    return pairs.select("site_a", "person_id_a", "site_b", "person_id_b", *MATCH_KEY)


def identity_links(src, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    keyed = match_keys(src).select("site", "person_id", *MATCH_KEY)
    dup_groups = keyed.groupBy(*MATCH_KEY).agg(F.min(F.struct("site", "person_id")).alias("root"),
                                               F.count_distinct("site").alias("sites"),
                                               F.count(F.lit(1)).alias("n"))
    dup_links = (keyed.join(dup_groups.where((F.col("sites") >= 2) & (F.col("n") >= 2)), MATCH_KEY)
                 .select(F.struct("site", "person_id").alias("a"), F.col("root").alias("b")))
    live = src["person"].where(F.col("voided") == 0).select("site", "person_id").distinct()
    ids = (src["patient_identifier"]
           .where((F.col("voided") == 0) & (F.col("identifier_type") == book.national_id_type))
           .select("site", F.col("patient_id").alias("person_id"),
                   normalise_identifier(F.col("identifier")).alias("nid"))
           .where(F.col("nid").isNotNull())
           .join(live, ["site", "person_id"], "left_semi")
           .distinct())
    id_groups = ids.groupBy("nid").agg(F.min(F.struct("site", "person_id")).alias("root"),
                                       F.count(F.lit(1)).alias("n"))
    id_links = (ids.join(id_groups.where(F.col("n") >= 2), "nid")
                .select(F.struct("site", "person_id").alias("a"), F.col("root").alias("b")))
    return dup_links.unionByName(id_links).where(F.col("a") != F.col("b"))


def patient_identity_clusters(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each linked record with its cluster's smallest member (by site, then person id) and cluster size."""
    labels = connected_components(identity_links(tables(spark, store), book))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node.site").alias("site"), F.col("node.person_id").alias("person_id"),
        F.col("label.site").alias("cluster_site"), F.col("label.person_id").alias("cluster_person_id"), "size")


def person_records(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """The records of the patient index with the ``person`` each belongs to: its identity cluster, or itself alone."""
    src = tables(spark, store)
    clusters = patient_identity_clusters(spark, src, book).select(
        "site", F.col("person_id").alias("patient_id"),
        F.struct(F.col("cluster_site").alias("site"), F.col("cluster_person_id").alias("patient_id")).alias("cluster"))
    return stored(
        patient_profile(src, as_of, book).join(clusters, ["site", "patient_id"], "left")
        .select(F.coalesce("cluster", F.struct("site", "patient_id")).alias("person"), "location_uuid",
                F.col("patient_id").alias("patientid"), "uuid", "full_name", "next_ts", "data_inicio_tarv", "dead",
                "exit_label", "activo_33_dia",
                ((F.col("activo_33_dia") == book.active_label) & F.col("exit_label").isNull()).alias("active")), "records")


def unified_patient_index(spark: SparkSession, store, as_of=DEFAULT_AS_OF, target_root: str | None = None,
                          book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One row per real person over all sites, shown by the record with the latest booked date.

    Index records of one identity cluster are one person; ties go to the lowest site uuid, then the lowest patient id.
    Writes ``unified_patient`` (the result) and ``unified_patient_link`` (each record with the site and patient id that
    name its person) below ``target_root``, a folder that doesn't hold them yet; by default a new one.
    """
    target_root = target_root or fresh_folder(spark, "unified")
    records = person_records(spark, store, as_of, book)
    # The time until a fixed far date is least for the latest booked date.
    wait = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("next_ts")
    main = F.min(F.struct(F.col("next_ts").isNull().alias("unbooked"), wait.alias("wait"), "location_uuid", "patientid",
                          "uuid", "full_name"))
    people = stored(records.groupBy("person").agg(
        main.alias("main"), F.count(F.lit(1)).alias("records"), F.count_distinct("location_uuid").alias("sites"),
        F.min("data_inicio_tarv").alias("first_start"), F.max("dead").alias("dead"), F.max("active").alias("active")),
        "people")
    index_path, link_path = (f"{target_root}/{name}" for name in ("unified_patient", "unified_patient_link"))
    people.select("main.location_uuid", "main.patientid", "main.uuid", "main.full_name", "records", "sites", "first_start",
                  "dead", ((F.col("dead") == 0) & F.col("active")).alias("active")).write.parquet(index_path)
    (records.select("person", "location_uuid", "patientid")
     .join(people.select("person", F.col("main.location_uuid").alias("person_location_uuid"),
                         F.col("main.patientid").alias("person_patientid")), "person")
     .drop("person").write.parquet(link_path))
    return spark.read.parquet(index_path)


def transfer_linkage(spark: SparkSession, store, tolerance_days: int = 90,
                     book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Match each live transfer-out state with the first transfer-in state of the same identity cluster at another site, starting no earlier than ``tolerance_days`` before the transfer out.

    Within a cluster, transfers are ordered by date and each transfer out takes the next transfer in (an as-of
    match by window), so no pairs are formed. A transfer in belongs to the last transfer out that it can follow; earlier
    ones were never received and stay without a match.
    """
    src = tables(spark, store)
    clusters = patient_identity_clusters(spark, src, book).select(
        "site", "person_id", F.struct("cluster_site", "cluster_person_id").alias("cluster"))
    prog = src["patient_program"].where((F.col("voided") == 0) & (F.col("program_id") == book.art_program))
    st = (prog.select("site", F.col("patient_id").alias("person_id"), "patient_program_id",
                      F.explode("states").alias("s"))
          .where((F.col("s.voided") == 0) & F.col("s.start_date").isNotNull()
                 & F.col("s.state").isin(book.transfer_out_state, book.transfer_in_state))
          .select("site", "person_id", "patient_program_id", F.col("s.state").alias("state"),
                  F.col("s.start_date").alias("start_date"), F.col("s.patient_state_id").alias("state_id"))
          .distinct()
          .join(clusters, ["site", "person_id"]))
    # Transfers in are placed tolerance_days earlier so a slightly back-dated one still follows its transfer out.
    key_date = F.when(F.col("state") == book.transfer_in_state,
                      F.date_add("start_date", tolerance_days)).otherwise(F.col("start_date"))
    ordered = st.withColumn("k", key_date)
    w = (Window.partitionBy("cluster").orderBy("k", F.desc("state"), "site", "state_id")
         .rowsBetween(1, Window.unboundedFollowing))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_in = F.col("state") == book.transfer_in_state
    place = F.struct("start_date", "site", "person_id", "patient_program_id")
    # The next transfer in may be a return to the same site; then the next one to another site counts, which is where the
    # site of the transfers in changes.
    last_site = F.last(F.when(is_in, F.col("site")), ignorenulls=True).over(before)
    moved = ordered.withColumn("moved", F.when(is_in & (last_site.isNull() | (last_site != F.col("site"))), place))
    moved = moved.withColumn("then", F.first("moved", ignorenulls=True).over(w))
    following = F.first(F.when(is_in, F.struct(place.alias("place"), F.col("then").alias("then"))), ignorenulls=True).over(w)
    matched = moved.withColumn("f", following).withColumn(
        "next_in", F.when(F.col("f.place.site") != F.col("site"), F.col("f.place")).otherwise(F.col("f.then")))
    outs = matched.where(F.col("state") == book.transfer_out_state)
    claims = Window.partitionBy("cluster", "next_in").orderBy(F.desc("start_date"), "site", "state_id")
    outs = outs.withColumn("claim", F.row_number().over(claims)).withColumn(
        "next_in", F.when(F.col("claim") == 1, F.col("next_in")))
    return outs.select(
        F.col("site").alias("from_site"), F.col("person_id").alias("from_person_id"),
        F.col("start_date").alias("transfer_out_date"), F.col("next_in.site").alias("to_site"),
        F.col("next_in.person_id").alias("to_person_id"), F.col("next_in.start_date").alias("transfer_in_date"),
        F.datediff("next_in.start_date", "start_date").alias("days_between"))


# Expected-result SQL (DuckDB), used by the tests.
def _key(col: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({repaired(col)}))), ' +', ' ', 'g')"


CROSS_SITE_DUPLICATES_SQL = with_ctes([("demo", DEMOGRAPHICS), ("k", f"""
SELECT DISTINCT p.site, p.person_id, p.birthdate, upper(trim(p.gender)) AS sex,
       {_key('d.given_name')} AS given_name, {_key('d.family_name')} AS family_name
FROM person p JOIN demo d ON d.site = p.site AND d.person_id = p.person_id
WHERE p.voided = 0"""), ("kk", """
SELECT * FROM k WHERE given_name IS NOT NULL AND family_name IS NOT NULL AND given_name <> '' AND family_name <> ''
  AND birthdate IS NOT NULL AND birthdate <> DATE '1900-01-01' AND sex IS NOT NULL""")], """
SELECT a.site AS site_a, a.person_id AS person_id_a, b.site AS site_b, b.person_id AS person_id_b,
       a.given_name, a.family_name, a.birthdate, a.sex
FROM kk a JOIN kk b ON a.given_name = b.given_name AND a.family_name = b.family_name AND a.birthdate = b.birthdate
  AND a.sex = b.sex AND a.site < b.site""")
