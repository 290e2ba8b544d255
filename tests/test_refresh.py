"""Loads into the central store: per-site replacement, logs, registry idempotence and nightly resume."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carebridge.plans import facts, refresh
from carebridge.plans.patient_index import patient_master
from carebridge.sources import central, snapshots
from carebridge.sources.store import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_fact_load_replaces_only_present_sites(spark, sf0001, scratch):
    src = tables(spark, sf0001)
    report = refresh.load_fact(spark, src, scratch, "visit_refresh")
    table = central.read_table(spark, report.table_path)
    expected = facts.visit_extract(spark, sf0001)
    assert _rows(table.select(*expected.columns)) == _rows(expected)
    # A second extract holding one site only replaces that site; the others keep their rows byte for byte.
    one = expected.groupBy("location_uuid").count().orderBy(F.desc("count"), "location_uuid").first()[0]
    before_other = _rows(table.where(F.col("location_uuid") != one).select(*expected.columns))
    smaller = expected.where((F.col("location_uuid") == one) & (F.substring("uuid", 1, 1) < "8"))
    assert 0 < smaller.count() < expected.where(F.col("location_uuid") == one).count()
    central.replace_sites(smaller, report.table_path)
    after = central.read_table(spark, report.table_path)
    assert _rows(after.where(F.col("location_uuid") != one).select(*expected.columns)) == before_other
    assert _rows(after.where(F.col("location_uuid") == one).select(*expected.columns)) == _rows(smaller)
    logs = spark.read.parquet(os.path.join(scratch, "data_transfer_logs"))
    assert logs.where(F.col("process_status") == "Finished").count() == report.counts.count()


def test_patient_load_equals_index(spark, sf0001, scratch):
    report = refresh.load_patients(spark, sf0001, scratch)
    loaded = central.read_table(spark, report.table_path)
    index = patient_master(spark, sf0001)
    assert _rows(loaded.select(*index.columns)) == _rows(index)
    counts = {r.location_uuid: r.record_count for r in report.counts.collect()}
    assert sum(counts.values()) == index.count()


def test_registry_is_idempotent(spark, sf0001, scratch):
    first = _rows(refresh.site_registry_refresh(spark, sf0001, scratch))
    second = _rows(refresh.site_registry_refresh(spark, sf0001, scratch))
    assert first == second
    assert len({r[4] for r in first}) == len(first)


def test_nightly_resume_equals_full_run(spark, sf0001, scratch):
    full = _rows(refresh.nightly_refresh(spark, sf0001, os.path.join(scratch, "a"), run_id="r1"))
    part = os.path.join(scratch, "b")
    refresh.nightly_refresh(spark, sf0001, part, run_id="r1", stop_after="patient_master_refresh")
    resumed = _rows(refresh.nightly_refresh(spark, sf0001, part, run_id="r1"))
    assert resumed == full
    jobs = {r[0] for r in full}
    assert jobs == set(refresh.NIGHTLY_ORDER)
    # The tables equal a fresh computation.
    src = tables(spark, sf0001)
    for job, (table, build) in refresh.FACT_JOBS.items():
        got = central.read_table(spark, os.path.join(part, table))
        assert got.count() == sum(r[3] for r in full if r[0] == job and r[2] == "Finished")
        expected = build(src)
        assert _rows(got.select(*expected.columns)) == _rows(expected)
    index = patient_master(spark, sf0001)
    loaded = central.read_table(spark, os.path.join(part, "patient"))
    assert _rows(loaded.select(*index.columns)) == _rows(index)


@pytest.mark.parametrize("stopped_call", ["_write", "_publish"])
def test_stopped_load_shows_nothing_and_goes_on_from_its_extract(spark, sf0001, scratch, monkeypatch, stopped_call):
    progress, real = os.path.join(scratch, "progress"), getattr(snapshots, stopped_call)
    expected = facts.drug_pickup_extract(spark, sf0001)
    old = expected.where(F.substring("uuid", 1, 1) < "8")
    path = central.table_path(scratch, "drug_pickup")
    central.replace_sites(old, path)

    def stop(*args):
        if stopped_call == "_write":
            real(*args)  # the new files are complete, but no snapshot names them
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, stopped_call, stop)
        with pytest.raises(RuntimeError):
            refresh.load_fact(spark, sf0001, scratch, "drug_pickup_refresh", progress=progress)
    assert _rows(central.read_table(spark, path)) == _rows(old)
    refresh.load_fact(spark, sf0001, scratch, "drug_pickup_refresh", progress=progress)
    assert len([name for name in os.listdir(progress) if name.startswith("extract-")]) == 1
    assert _rows(central.read_table(spark, path).select(*expected.columns)) == _rows(expected)
    # Finished sites are not written again.
    before = snapshots.latest(spark, path)
    refresh.load_fact(spark, sf0001, scratch, "drug_pickup_refresh", progress=progress)
    assert snapshots.latest(spark, path) == before


def test_half_written_snapshot_is_skipped(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b c/d", 3)], "location_uuid string, n int")
    central.replace_sites(rows, path)
    newest = max(name for name in os.listdir(os.path.join(path, "_snapshots")) if name.isdigit())
    with open(os.path.join(path, "_snapshots", f"{int(newest) + 1:010d}"), "w") as file:
        file.write('{"schema": {"ty')
    assert _rows(central.read_table(spark, path)) == [("a", 1), ("b", 2), ("b c/d", 3)]
    central.replace_sites(rows.where("n = 1").withColumn("n", F.lit(7)), path, emptied=["b c/d"])
    assert _rows(central.read_table(spark, path)) == [("a", 7), ("b", 2)]
    assert snapshots.unused_loads(spark, path, keep=1) == []
    central.replace_sites(rows, path)
    assert len(snapshots.unused_loads(spark, path, keep=1)) == 2
    assert central.read_table(spark, path).count() == 3
    empty = os.path.join(scratch, "empty")
    central.replace_sites(rows.limit(0), empty)
    assert central.read_table(spark, empty).schema == rows.schema and central.read_table(spark, empty).count() == 0


def test_refresh_by_patient_can_be_repeated_and_stopped(spark, scratch, monkeypatch):
    path, schema = os.path.join(scratch, "phones"), "patient_uuid string, value string"
    refreshed = spark.createDataFrame([("indexed",), ("gone",)], "patient_uuid string")
    old = [("indexed", "1"), ("gone", "2"), ("other", "3"), ("not indexed", "4")]
    refresh.refresh_by_patient(spark, spark.createDataFrame(old, schema), path, refreshed.limit(0))
    new = spark.createDataFrame([("indexed", "5"), ("not indexed", "4")], schema)
    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_by_patient(spark, new, path, refreshed)
    assert _rows(central.read_table(spark, path)) == sorted(old)
    for _ in range(2):
        table = refresh.refresh_by_patient(spark, new, path, refreshed)
        assert _rows(table) == [("indexed", "5"), ("not indexed", "4"), ("other", "3")]


def test_site_error_log_appends(spark, sf0001, scratch):
    rows = refresh.site_error_log(spark, sf0001, target_root=scratch).collect()
    log = spark.read.parquet(os.path.join(scratch, "error_logs"))
    assert log.count() == len(rows) > 0
    from carebridge.plans.quality import site_error_log
    assert sorted(rows) == sorted(site_error_log(spark, sf0001).collect())


def test_other_site_files_untouched(spark, sf0001, scratch):
    table = refresh.load_fact(spark, sf0001, scratch, "drug_pickup_refresh").table_path
    before = snapshots.latest(spark, table)["folders"]
    assert len(before) > 1

    def contents(site):
        folder = os.path.join(table, before[site])
        return {f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder)}

    first, *others = sorted(before)
    files = {site: contents(site) for site in others}
    one = F.col("location_uuid") == first.split("=", 1)[1]
    central.replace_sites(central.read_table(spark, table).where(one).limit(1), table)
    after = snapshots.latest(spark, table)["folders"]
    assert {site: contents(site) for site in others} == files
    assert {site for site in after if after[site] != before[site]} == {first}
    assert central.read_table(spark, table).where(one).count() == 1


def test_registry_logs_sites_without_home(spark, sf0001, scratch):
    from carebridge.plans.quality import site_error_log
    refresh.site_registry_refresh(spark, sf0001, scratch)
    errors = spark.read.parquet(os.path.join(scratch, "error_logs")).where(
        F.col("process_type") == "site_registry_refresh")
    missing = {r.site for r in site_error_log(spark, sf0001).collect() if r.reason == "no default location"}
    assert errors.count() == len(missing) > 0
    assert all(any(m in r.error_message for m in missing) for r in errors.collect())


def test_patient_load_logs_unloadable_sites(spark, sf0001, scratch):
    from carebridge.plans.quality import site_error_log
    refresh.load_patients(spark, sf0001, scratch)
    errors = spark.read.parquet(os.path.join(scratch, "error_logs")).where(
        F.col("process_type") == "patient_master_refresh")
    assert errors.count() == site_error_log(spark, sf0001).count()
    transfers = spark.read.parquet(os.path.join(scratch, "data_transfer_logs"))
    assert transfers.where(F.col("process_status") == "Finished").agg(F.sum("record_count")).first()[0] == \
        patient_master(spark, sf0001).count()


def test_incremental_refresh_ends_equal_to_full(spark, sf0001, scratch):
    src = tables(spark, sf0001)
    cut = F.lit("2022-01-01").cast("timestamp_ntz")
    earlier = src.filtered(encounter=F.col("date_created") < cut, obs=F.col("date_created") < cut)
    refresh.incremental_refresh(spark, earlier, scratch)
    status = refresh.incremental_refresh(spark, src, scratch).collect()
    assert all(r.changed == r.refreshed for r in status)
    for job in refresh.INCREMENTAL_JOBS:
        table, build = refresh.FACT_JOBS[job]
        expected = build(src)
        got = central.read_table(spark, os.path.join(scratch, table))
        assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_late_void_reaches_the_central_table(spark, sf0001, scratch):
    src = tables(spark, sf0001)
    refresh.incremental_refresh(spark, src, scratch)
    table = central.read_table(spark, os.path.join(scratch, "drug_pickup"))
    # A site that loses its last row would keep it: an empty extract replaces nothing.
    largest = table.groupBy("location_uuid").count().orderBy(F.desc("count")).first()[0]
    pickup = table.where(F.col("location_uuid") == largest).first()
    obs = src["obs"].withColumn("voided", F.when(F.col("uuid") == pickup.uuid, 1).otherwise(F.col("voided")))
    status = refresh.incremental_refresh(spark, src.with_frames(obs=obs), scratch).where("changed").collect()
    assert len(status) == 1
    assert central.read_table(spark, os.path.join(scratch, "drug_pickup")).where(F.col("uuid") == pickup.uuid).count() == 0


def test_programs_are_written_by_patient_latest_admission_first(spark, sf001, scratch):
    path = refresh.load_fact(spark, sf001, scratch, "program_history_refresh").table_path
    several = 0
    for folder in snapshots.latest(spark, path)["folders"].values():
        for name in os.listdir(os.path.join(path, folder)):
            if name.endswith(".parquet"):
                rows = pq.read_table(os.path.join(path, folder, name), columns=["patient_uuid", "data_admissao"]).to_pylist()
                order = [(row["patient_uuid"], -row["data_admissao"].toordinal()) for row in rows]
                assert order == sorted(order)
                several += len(set(order)) - len({patient for patient, _ in order})
    assert several > 0
