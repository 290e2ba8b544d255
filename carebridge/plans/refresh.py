"""Loads into the central store: site registration, the patient index, the fact tables and phones, with
per-site transfer and error logs, and the resumable nightly run that chains them.

Every load is one Spark job over all sites. The extract is first staged (written and read back), which cuts
its lineage, gives the true per-site row counts cheaply, and means a failed replace can be retried from the
staged files; the staged rows then replace only their own site partitions.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.text import repair_text
from carebridge.operators import facts
from carebridge.operators.registry import home_keys, home_locations, known_sites
from carebridge.plans.facts import PHONE_SQL, PROGRAM_SQL
from carebridge.plans.patient_index import conform_patient, patient_extract
from carebridge.plans.quality import site_error_log as unloadable_sites
from carebridge.plans.sql_parts import HOME, fact_ctes, index_ctes, repaired, with_ctes
from carebridge.session import shared_folder
from carebridge.sources import central, snapshots
from carebridge.sources.store import tables

DEFAULT_AS_OF = "2022-04-01"

# Job name -> (central table, extract builder).
FACT_JOBS = {
    "visit_refresh": ("patient_visit", facts.visits),
    "drug_pickup_refresh": ("drug_pickup", facts.drug_pickups),
    "viral_load_refresh": ("viral_load", facts.viral_loads),
    "program_history_refresh": ("patient_program", facts.program_history),
    "phone_refresh": ("person_attribute", facts.phones),
}

NIGHTLY_ORDER = ("site_registry_refresh", "patient_master_refresh", "visit_refresh", "drug_pickup_refresh",
                 "viral_load_refresh", "program_history_refresh", "phone_refresh")

RUN_SCHEMA = StructType([
    StructField("job", StringType()), StructField("site", StringType()),
    StructField("status", StringType()), StructField("record_count", LongType()),
])


def written_order(table: str) -> tuple[str | Column, ...]:
    """The order of a site's rows in a central table: by patient, and a patient's latest admission first."""
    if table == "patient":
        return ("uuid",)
    return ("patient_uuid", F.desc("data_admissao")) if table == "patient_program" else ("patient_uuid",)


@dataclass
class LoadReport:
    """Outcome of one load: per-site row counts of this run's extract, and the table written."""
    job: str
    table_path: str
    counts: DataFrame          # location_uuid, record_count (sites with a home location, 0 when empty)
    elapsed: float


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _stage(spark: SparkSession, df: DataFrame, target_root: str, name: str) -> tuple[DataFrame, str]:
    path = os.path.join(target_root, "_staging", name, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


COUNT_SCHEMA = StructType([StructField("location_uuid", StringType()), StructField("record_count", LongType())])


def _site_counts(src, staged: DataFrame, book: Codebook) -> DataFrame:
    """Per-site row counts of a staged extract, materialised (at most one row per site) so that they outlive
    the staging files."""
    homes = home_keys(src, book).select("location_uuid")
    per = staged.groupBy("location_uuid").agg(F.count(F.lit(1)).alias("record_count"))
    counts = homes.join(per, "location_uuid", "left").select(
        "location_uuid", F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"))
    return src.spark.createDataFrame(counts.collect(), COUNT_SCHEMA)


def _write_logs(spark: SparkSession, src, target_root: str, report: LoadReport, table: str, run_time,
                book: Codebook, extra_errors: DataFrame | None = None) -> None:
    logs = central.log_rows(report.counts, run_time=run_time, process_type=report.job, status="Finished",
                            table_name=table, elapsed=report.elapsed)
    central.append_log(spark, logs, os.path.join(target_root, "data_transfer_logs"), with_elapsed=True)
    no_home = known_sites(src).join(home_keys(src, book), "site", "left_anti").select(
        F.lit(None).cast("string").alias("location_uuid"), F.lit(0).cast("long").alias("record_count"),
        F.concat(F.lit("no default location for site "), F.col("site")).alias("message"))
    errors = no_home if extra_errors is None else no_home.unionByName(extra_errors)
    err = errors.select(
        F.lit(run_time).cast("timestamp_ntz").alias("process_date"), F.lit(report.job).alias("process_type"),
        "record_count", F.lit("Error").alias("process_status"), F.col("message").alias("error_message"),
        F.lit(table).alias("table_name"), "location_uuid")
    central.append_log(spark, err, os.path.join(target_root, "error_logs"), with_elapsed=False)


OBS_FACT_JOBS = ("visit_refresh", "drug_pickup_refresh", "viral_load_refresh")


def log_failure(spark: SparkSession, target_root: str, job: str, error: Exception, run_time: dt.datetime) -> None:
    """Append one row to the error log for a load that failed as a whole."""
    row = spark.range(1).select(
        F.lit(run_time).cast("timestamp_ntz").alias("process_date"), F.lit(job).alias("process_type"),
        F.lit(0).cast("long").alias("record_count"), F.lit("Error").alias("process_status"),
        F.lit(f"{type(error).__name__}: {error}"[:2000]).alias("error_message"),
        F.lit(FACT_JOBS[job][0] if job in FACT_JOBS else job).alias("table_name"),
        F.lit(None).cast("string").alias("location_uuid"))
    central.append_log(spark, row, os.path.join(target_root, "error_logs"), with_elapsed=False)


def logs_failure(load):
    """Makes a load that raises leave a row in the error log first."""

    @functools.wraps(load)
    def run(spark: SparkSession, store, target_root: str, *args, **kwargs) -> LoadReport:
        job = {"load_patients": "patient_master_refresh", "load_registry": "site_registry_refresh"}.get(load.__name__)
        try:
            return load(spark, store, target_root, *args, **kwargs)
        except Exception as error:
            log_failure(spark, target_root, job or kwargs.get("job", args[0] if args else ""), error, _now())
            raise

    return run


@logs_failure
def load_fact(spark: SparkSession, store, target_root: str, job: str, book: Codebook = DEFAULT_CODEBOOK,
              run_time: dt.datetime | None = None, base: DataFrame | None = None,
              progress: str | None = None) -> LoadReport:
    """Refresh one fact table for every site: stage the extract, replace each site's partition, log.

    ``base`` is an already staged ``facts.fact_base`` shared by the observation-based loads. With a ``progress`` folder
    a load that was stopped goes on from its staged extract and leaves finished sites as they are."""
    src = tables(spark, store)
    table, build = FACT_JOBS[job]
    started = time.monotonic()
    extract = build(src, book, base=base) if (base is not None and job in OBS_FACT_JOBS) else build(src, book)
    path = central.table_path(target_root, table)
    if progress:
        staged, staged_path = central.staged_by_site(spark, extract, progress)
        central.replace_unfinished_sites(spark, staged, path, progress, sort_by=written_order(table))
    else:
        staged, staged_path = _stage(spark, extract, target_root, table)
        central.replace_sites(staged, path, sort_by=written_order(table))
    report = LoadReport(job, path, _site_counts(src, staged, book), time.monotonic() - started)
    _write_logs(spark, src, target_root, report, table, run_time or _now(), book)
    if staged_path:
        _delete(spark, staged_path)
    return report


@logs_failure
def load_patients(spark: SparkSession, store, target_root: str, as_of=DEFAULT_AS_OF,
                  book: Codebook = DEFAULT_CODEBOOK, run_time: dt.datetime | None = None,
                  progress: str | None = None) -> LoadReport:
    """Rebuild the patient index: stage the extract, conform it, replace each site's rows, log per site.

    ``progress`` works as in ``load_fact``."""
    src = tables(spark, store)
    started = time.monotonic()
    extract = patient_extract(spark, src, as_of, book)
    path = central.table_path(target_root, "patient")
    if progress:
        staged, staged_path = central.staged_by_site(spark, extract, progress)
        conformed = conform_patient(staged)
        central.replace_unfinished_sites(spark, conformed, path, progress, sort_by=written_order("patient"))
    else:
        staged, staged_path = _stage(spark, extract, target_root, "temp_patients")
        conformed = conform_patient(staged)
        central.replace_sites(conformed, path, sort_by=written_order("patient"))
    counts = _site_counts(src, conformed, book)
    report = LoadReport("patient_master_refresh", path, counts, time.monotonic() - started)
    homes = home_keys(src, book).select("site", "location_uuid")
    no_patients = (counts.where(F.col("record_count") == 0).join(homes, "location_uuid")
                   .select("location_uuid", "record_count", F.concat(F.lit("no patients for site "), F.col("site"))
                           .alias("message")))
    _write_logs(spark, src, target_root, report, "patient", run_time or _now(), book, extra_errors=no_patients)
    if staged_path:
        _delete(spark, staged_path)
    return report


def registry_rows(src, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Registry rows for every site with a home location, name and description repaired."""
    return home_locations(src, book).select(
        "location_id", "uuid", repair_text(F.col("name")).alias("name"),
        repair_text(F.col("description")).alias("description"), F.col("site").alias("db_name"))


@logs_failure
def load_registry(spark: SparkSession, store, target_root: str, book: Codebook = DEFAULT_CODEBOOK,
                  run_time: dt.datetime | None = None) -> LoadReport:
    """Register each site's home location once: only sites not yet in the registry are appended."""
    src = tables(spark, store)
    started = time.monotonic()
    path = central.table_path(target_root, "location")
    new = registry_rows(src, book)
    if central.exists(spark, path):
        registered = central.read_table(spark, path).select("db_name")
        new = new.join(registered, "db_name", "left_anti")
    new = new.select("location_id", "uuid", "name", "description", "db_name")
    staged, staged_path = _stage(spark, new, target_root, "location")
    staged.coalesce(1).write.mode("append").parquet(path)
    counts = spark.createDataFrame(
        staged.groupBy(F.col("uuid").alias("location_uuid")).agg(F.count(F.lit(1)).alias("record_count")).collect(),
        COUNT_SCHEMA)
    report = LoadReport("site_registry_refresh", path, counts, time.monotonic() - started)
    _write_logs(spark, src, target_root, report, "location", run_time or _now(), book)
    _delete(spark, staged_path)
    return report


def _job_site_rows(spark: SparkSession, src, job: str, table_path: str, book: Codebook) -> DataFrame:
    """(job, site, status, record_count) for every known site after ``job`` has run."""
    homes = home_keys(src, book).select("site", "location_uuid")
    table = central.read_table(spark, table_path)
    if job == "site_registry_refresh":
        per = table.groupBy(F.col("db_name").alias("site")).agg(F.count(F.lit(1)).alias("n"))
        held = homes.join(per, "site", "left")
    else:
        per = table.groupBy("location_uuid").agg(F.count(F.lit(1)).alias("n"))
        held = homes.join(per, "location_uuid", "left")
    finished = held.select(F.lit(job).alias("job"), "site", F.lit("Finished").alias("status"),
                           F.coalesce("n", F.lit(0)).cast("long").alias("record_count"))
    errors = known_sites(src).join(homes, "site", "left_anti").select(
        F.lit(job).alias("job"), "site", F.lit("Error").alias("status"), F.lit(0).cast("long").alias("record_count"))
    return finished.unionByName(errors)


def narrowed_sources(spark: SparkSession, src, target_root: str, book: Codebook = DEFAULT_CODEBOOK):
    """Stage, once per run, the live observations and encounters that any load of the nightly run reads (the
    concepts and encounter types of the patient index and the fact tables), so the two largest raw tables are
    scanned once instead of once per load. Returns the narrowed tables and the staged folders."""
    concepts = sorted({book.regimen_concept, book.start_date_concept, book.next_visit_concept,
                       book.next_pickup_concept, *book.viral_load_concepts, book.cause_of_death_concept})
    types = sorted({*book.start_date_types, *book.viral_load_types, *book.appointment_types})
    obs = src["obs"]
    obs = (obs.where((F.col("voided") == 0) & F.col("concept_id").isin(concepts))
           .withColumn("value_text", F.lit(None).cast("string")).select(*obs.columns))
    enc = src["encounter"].where((F.col("voided") == 0) & F.col("encounter_type").isin(types))
    staged_obs, obs_path = _stage(spark, obs, target_root, "obs")
    staged_enc, enc_path = _stage(spark, enc, target_root, "encounter")
    narrowed = src.with_frames(obs=staged_obs, encounter=staged_enc)
    return narrowed, [obs_path, enc_path]


def nightly_refresh(spark: SparkSession, store, target_root: str | None = None, as_of=DEFAULT_AS_OF,
                    run_id: str | None = None, book: Codebook = DEFAULT_CODEBOOK,
                    stop_after: str | None = None) -> DataFrame:
    """Run registration, the patient index, the four fact loads and phones for all sites.

    Finished jobs are recorded under ``_runs/<run_id>``, and the finished sites of each job, with its staged extract, under
    ``_progress/<run_id>``. A restarted run with the same id skips both and returns the same rows as an uninterrupted run. ``stop_after`` ends the run after the named job (to
    simulate a stop). Name ``target_root`` and ``run_id`` to resume a run from another process; without a run id every
    call is a new run, which sees the raw data as they are.
    """
    src = tables(spark, store)
    from carebridge import __version__
    key = hashlib.sha1(f"{os.path.abspath(str(store))}|{as_of}|{__version__}".encode()).hexdigest()[:16]
    target_root = target_root or shared_folder(spark, "carebridge", "central", key)
    run_id = run_id or uuid.uuid4().hex
    runs = os.path.join(target_root, "_runs", run_id)
    run_time = _now()
    base, base_path = None, None
    narrowed, narrowed_paths = None, []
    for job in NIGHTLY_ORDER:
        marker = os.path.join(runs, job)
        if not central.exists(spark, os.path.join(marker, "_SUCCESS")):
            progress = os.path.join(target_root, "_progress", run_id, job)
            if job == "site_registry_refresh":
                report = load_registry(spark, src, target_root, book, run_time)
            else:
                if narrowed is None:
                    narrowed, narrowed_paths = narrowed_sources(spark, src, target_root, book)
                if job == "patient_master_refresh":
                    report = load_patients(spark, narrowed, target_root, as_of, book, run_time, progress)
                else:
                    if job in OBS_FACT_JOBS and base is None:
                        # One join of the observations serves the three observation-based loads.
                        base, base_path = _stage(spark, facts.fact_base(narrowed, book), target_root, "fact_base")
                    report = load_fact(spark, narrowed, target_root, job, book, run_time, base=base, progress=progress)
            rows = _job_site_rows(spark, src, job, report.table_path, book)
            rows.coalesce(1).write.mode("overwrite").parquet(marker)
        if stop_after == job:
            break
    for path in [p for p in [base_path, *narrowed_paths] if p is not None]:
        _delete(spark, path)
    return spark.read.schema(RUN_SCHEMA).parquet(os.path.join(runs, "*"))


def _default_target(spark: SparkSession, store, name: str) -> str:
    key = hashlib.sha1(os.path.abspath(str(store)).encode()).hexdigest()[:16]
    return shared_folder(spark, "carebridge", name, key)


def site_registry_refresh(spark: SparkSession, store, target_root: str | None = None,
                          book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Register new sites' home locations in the central location table; returns the table."""
    target_root = target_root or _default_target(spark, store, "registry")
    report = load_registry(spark, store, target_root, book)
    return central.read_table(spark, report.table_path).select(
        "location_id", "uuid", "name", "description", "db_name")


def _load_and_read(spark: SparkSession, store, job: str, target_root: str | None,
                   book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    src = tables(spark, store)
    target_root = target_root or _default_target(spark, store, "central")
    schema = FACT_JOBS[job][1](src, book).schema
    report = load_fact(spark, src, target_root, job, book)
    return central.read_table(spark, report.table_path).select(*schema.names)


def visit_refresh(spark: SparkSession, store, target_root: str | None = None,
                  book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Load every consultation with its next booked date into the central visit table; returns the table."""
    return _load_and_read(spark, store, "visit_refresh", target_root, book)


def drug_pickup_refresh(spark: SparkSession, store, target_root: str | None = None,
                        book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Load every pharmacy pickup with its next booked date into the central pickup table; returns the table."""
    return _load_and_read(spark, store, "drug_pickup_refresh", target_root, book)


def viral_load_refresh(spark: SparkSession, store, target_root: str | None = None,
                       book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Load every viral-load result into the central viral-load table; returns the table."""
    return _load_and_read(spark, store, "viral_load_refresh", target_root, book)


def program_history_refresh(spark: SparkSession, store, target_root: str | None = None,
                            book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Load the therapy-program state history into the central program table; returns the table."""
    return _load_and_read(spark, store, "program_history_refresh", target_root, book)


def phone_refresh(spark: SparkSession, store, target_root: str | None = None,
                  book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Load every live phone number into the central attribute table; returns the table."""
    return _load_and_read(spark, store, "phone_refresh", target_root, book)


def patient_master_refresh(spark: SparkSession, store, target_root: str | None = None, as_of=DEFAULT_AS_OF,
                           book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Rebuild the central patient index per site (staged, conformed, replaced, logged); returns the table."""
    from carebridge.plans.patient_index import PATIENT_COLUMNS, patient_master
    src = tables(spark, store)
    target_root = target_root or _default_target(spark, store, f"central-{as_of}")
    schema = patient_master(spark, src, as_of, book).schema
    report = load_patients(spark, src, target_root, as_of, book)
    return central.read_table(spark, report.table_path, schema).select(*PATIENT_COLUMNS)


def merge_site_extract(spark: SparkSession, new: DataFrame, table_path: str,
                       site_column: str = central.SITE_COLUMN) -> DataFrame:
    """Merge a new extract into a central table site by site: the extract's sites are replaced whole, all
    other site partitions stay untouched. Returns the table."""
    central.replace_sites(new, table_path, site_column)
    return central.read_table(spark, table_path, new.schema).select(*new.columns)


def replace_by_patient(old: DataFrame, new: DataFrame, refreshed_patients: DataFrame,
                       key: str = "patient_uuid") -> DataFrame:
    """For a table without a site column: drop the old rows of the refreshed sites' indexed patients, then add
    the new rows. Other patients' rows are kept as they were."""
    kept = old.join(refreshed_patients.select(key).distinct(), key, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def refresh_by_patient(spark: SparkSession, new: DataFrame, table_path: str, refreshed_patients: DataFrame,
                       key: str = "patient_uuid") -> DataFrame:
    """``replace_by_patient`` on a written table, which changes in one step; returns the table.

    Patients with new rows lose their old ones too, indexed or not, so a second run with the same rows changes nothing. A run
    that stops leaves the old table."""
    if central.table_exists(spark, table_path):
        replaced = refreshed_patients.select(key).unionByName(new.select(key))
        new = replace_by_patient(central.read_table(spark, table_path), new, replaced, key)
    snapshots.replace_table(new.repartition(key), table_path, (key,))
    return central.read_table(spark, table_path)


INCREMENTAL_JOBS = ("visit_refresh", "drug_pickup_refresh", "viral_load_refresh", "program_history_refresh")


def site_fingerprints(src) -> DataFrame:
    """One row per site with a sum over the hashes of its people, encounters, observations and enrolments.

    It doesn't depend on the order of rows, and any added, removed or changed row changes it. Each half of a hash is summed
    on its own, so that billions of rows fit."""
    parts = [src[table].select("site", F.xxhash64(F.lit(table), *src[table].columns).alias("hash"))
             for table in ("person", "encounter", "obs", "patient_program")]
    half = (1 << 31) - 1
    return functools.reduce(DataFrame.unionByName, parts).groupBy("site").agg(
        F.sum(F.col("hash").bitwiseAND(half)).alias("low"),
        F.sum(F.shiftright("hash", 32).bitwiseAND(half)).alias("high"))


def incremental_refresh(spark: SparkSession, store, target_root: str, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Refresh the four fact tables only for sites whose rows changed since the last run.

    A fingerprint of each site's rows is kept in ``_state/fingerprints``. It also tells of rows that were voided or corrected
    without a new entry time. A site whose fingerprint differs is extracted again and its rows are replaced, every other site
    is left as it is. Returns one row per site with a home location: changed and refreshed.
    """
    src = tables(spark, store)
    # The home location decides which rows count, so it is part of the fingerprint.
    now = home_keys(src, book).select("site", "location_uuid").join(site_fingerprints(src), "site", "left").select(
        "site", F.concat_ws("-", "location_uuid", "low", "high").alias("fingerprint"), F.col("low").isNotNull().alias("filled"))
    state_path = os.path.join(target_root, "_state", "fingerprints")
    if central.table_exists(spark, state_path):
        seen = central.read_table(spark, state_path).select("site", F.col("fingerprint").alias("seen"))
    else:
        seen = spark.createDataFrame([], "site string, seen string")
    status = now.join(seen, "site", "left").select(
        "site", "fingerprint", F.when(F.col("seen").isNull(), F.col("filled"))
        .otherwise(F.col("seen") != F.col("fingerprint")).alias("changed"))
    collected = status.collect()  # one row per site with a home location
    status = src.spark.createDataFrame(collected, status.schema)
    changed = sorted(r.site for r in collected if r.changed)
    # Only the changed sites' rows are read: the site filter reaches the parquet scans (and prunes site
    # partitions of a site-partitioned raw store).
    big = ("person", "encounter", "obs", "patient_program")
    only_changed = src.filtered(**{t: F.col("site").isin(changed) for t in big})
    only_changed.memo.update(src.memo)
    for job in INCREMENTAL_JOBS:
        table, build = FACT_JOBS[job]
        if not changed:
            break
        extract = build(only_changed, book)
        staged, staged_path = _stage(spark, extract, target_root, table)
        central.replace_sites(staged, central.table_path(target_root, table), sort_by=written_order(table))
        _delete(spark, staged_path)
    snapshots.replace_table(status.select("site", "fingerprint").coalesce(1), state_path)
    return status.select("site", "changed", F.col("changed").alias("refreshed"))


def site_error_log(spark: SparkSession, store, as_of=DEFAULT_AS_OF, target_root: str | None = None,
                   book: Codebook = DEFAULT_CODEBOOK, run_time: dt.datetime | None = None) -> DataFrame:
    """Sites a refresh cannot load, and why; the rows are also appended to the central error log with the run
    time. Returns the sites and reasons."""
    src = tables(spark, store)
    target_root = target_root or _default_target(spark, store, "central")
    rows = unloadable_sites(spark, src, as_of, book)
    homes = home_keys(src, book).select("site", "location_uuid")
    log = rows.join(homes, "site", "left").select(
        F.lit(run_time or _now()).cast("timestamp_ntz").alias("process_date"),
        F.lit("site_check").alias("process_type"), F.lit(0).cast("long").alias("record_count"),
        F.lit("Error").alias("process_status"),
        F.concat(F.col("reason"), F.lit(" for site "), F.col("site")).alias("error_message"),
        F.lit("patient").alias("table_name"), "location_uuid")
    central.append_log(spark, log, os.path.join(target_root, "error_logs"), with_elapsed=False)
    return rows


# Expected-result SQL (DuckDB) for the loads' returned tables, used by the tests.
SITE_REGISTRY_REFRESH_SQL = with_ctes([("home", HOME)], f"""
SELECT location_id, uuid, {repaired("name")} AS name, {repaired("description")} AS description, site AS db_name
FROM home""")

_SITES = "SELECT site FROM clinic_location UNION SELECT site FROM global_property"
NIGHTLY_REFRESH_SQL = with_ctes(index_ctes() + fact_ctes(home=False) + [
    ("prog", PROGRAM_SQL.replace("WITH home AS", "WITH home2 AS").replace("JOIN home h", "JOIN home2 h")),
    ("phones", PHONE_SQL.replace("WITH home AS", "WITH home2 AS").replace("JOIN home h", "JOIN home2 h")),
    ("held", """
SELECT 'patient_master_refresh' AS job, location_uuid, count(*) AS n FROM idx GROUP BY ALL
UNION ALL SELECT 'visit_refresh', location_uuid, count(*) FROM visits GROUP BY ALL
UNION ALL SELECT 'drug_pickup_refresh', location_uuid, count(*) FROM pickups GROUP BY ALL
UNION ALL SELECT 'viral_load_refresh', location_uuid, count(*) FROM vls GROUP BY ALL
UNION ALL SELECT 'program_history_refresh', location_uuid, count(*) FROM prog GROUP BY ALL
UNION ALL SELECT 'phone_refresh', location_uuid, count(*) FROM phones GROUP BY ALL"""),
    ("jobs", "SELECT unnest(['site_registry_refresh', 'patient_master_refresh', 'visit_refresh', "
             "'drug_pickup_refresh', 'viral_load_refresh', 'program_history_refresh', 'phone_refresh']) AS job"),
], f"""
SELECT j.job, h.site, 'Finished' AS status,
       CAST(CASE WHEN j.job = 'site_registry_refresh' THEN 1 ELSE coalesce(c.n, 0) END AS BIGINT) AS record_count
FROM jobs j CROSS JOIN home h LEFT JOIN held c ON c.job = j.job AND c.location_uuid = h.uuid
UNION ALL
SELECT j.job, s.site, 'Error', CAST(0 AS BIGINT) FROM jobs j CROSS JOIN ({_SITES}) s
WHERE s.site NOT IN (SELECT site FROM home)""")
