"""Hand-made cases for number text, long link chains, keyed stream tables, month series and transfer matching."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carebridge.functions.labels import plain_number
from carebridge.operators.components import connected_components
from carebridge.plans import analytics, identity, models
from carebridge.sources import central
from carebridge.sources.ingest import SchemaMismatch, check_schema
from carebridge.sources.tables import SourceTables
from carebridge.streaming import feeds, keyed_table


def test_numbers_keep_their_fraction(spark):
    numbers = {0.5: "0.5", 12.25: "12.25", 999.6: "999.6", 0.0: "0", 1000.0: "1000", 1e21: "1000000000000000000000"}
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", plain_number("n").alias("text")).collect()
    assert {r.n: r.text for r in rows} == numbers


def test_a_long_chain_is_one_component(spark):
    links = [(k, k + 1) for k in range(200)] + [(500, 501), (7, 7), (900, 900)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500, 900: 900}


def test_a_void_empties_a_partition_of_the_mirror(spark, sf0001, scratch):
    obs = SourceTables(spark, sf0001)["obs"]
    one = obs.where(F.col("voided") == 0).limit(1)
    first, later = f"{scratch}/in/a", f"{scratch}/in/b"
    one.write.parquet(first)
    changed = spark.read.parquet(first).withColumns({"voided": F.lit(1), "date_created": F.expr("date_created + INTERVAL 1 DAY")})
    for part in (None, changed.select(*obs.columns), one):  # created, voided, and the old version once more
        if part is not None:
            part.write.mode("append").parquet(later)
        stream = spark.readStream.schema(obs.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        feeds.start_obs_mirror(stream, f"{scratch}/obs", f"{scratch}/checkpoint").awaitTermination()
        assert feeds.live_observations(spark, f"{scratch}/obs").count() == (part is None)


def test_site_activity_counts_again_after_a_stop_between_its_writes(spark, sf0001, scratch, monkeypatch):
    encounters = SourceTables(spark, sf0001)["encounter"]
    encounters.write.parquet(f"{scratch}/in")

    def run():
        stream = spark.readStream.schema(encounters.schema).parquet(f"{scratch}/in")
        feeds.start_site_activity(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the daily table is written")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(feeds, "upsert_latest", stop)
        run()
    run()
    expected = (encounters.where(F.col("voided") == 0).groupBy("site", F.to_date("encounter_datetime").alias("day"))
                .agg(F.count_distinct("encounter_id"), F.count_distinct("patient_id")))
    got = central.read_table(spark, f"{scratch}/out/daily").select("site", "day", "encounters", "patients")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    keys = spark.read.parquet(f"{scratch}/out/encounter_keys")
    assert len(keys.inputFiles()) <= 4 * keys.select("month").distinct().count()


def test_an_upsert_shuffles_each_row_once(spark, scratch, monkeypatch):
    def upsert(*rows):
        batch = spark.createDataFrame(rows, "key long, version long, value string, part long")
        keyed_table.upsert_latest(batch, f"{scratch}/table", ["key"], "version", ["part"])

    plans, stored = [], keyed_table.stored
    monkeypatch.setattr(keyed_table, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or stored(df, name))
    upsert((1, 5, "a", 0), (2, 5, "b", 0), (3, 5, "c", 1))
    upsert((1, 4, "older", 0), (2, 5, "as old", 0), (2, 3, "older", 0), (4, 1, "d", 0))
    found = {r.key: r.value for r in spark.read.parquet(f"{scratch}/table").collect()}
    assert found == {1: "a", 2: "as old", 3: "c", 4: "d"}
    physical = plans[-1].split("== Physical Plan ==")[1]
    assert physical.count("hashpartitioning(key") == 1


def test_retention_series_starts_at_the_next_first_of_a_month(spark, sf0001):
    series = analytics.retention_series(spark, sf0001, first="2021-01-15", last="2021-04-20")
    assert {r.as_of for r in series.select("as_of").distinct().collect()} == {dt.date(2021, m, 1) for m in (2, 3, 4)}


def test_transfers_match_another_site_only(spark, monkeypatch):
    def enrolment(site, person, number, *states):
        history = [(number * 10 + k, state, dt.date(2020, month, 1), None, 0) for k, (state, month) in enumerate(states)]
        return (number, site, f"u{number}", person, 2, dt.datetime(2020, 1, 1), None, 1, 0, history)

    programs = [  # made-up persons: 1 leaves a, returns to a, then enters b; 2 leaves and returns; 3 only leaves
        enrolment("a", 1, 1, (7, 2), (29, 3)), enrolment("b", 11, 2, (29, 5)),
        enrolment("a", 2, 3, (7, 2), (29, 3)), enrolment("a", 3, 4, (7, 4)),
    ]
    clusters = [("a", 1, "a", 1), ("b", 11, "a", 1), ("a", 2, "a", 2), ("a", 3, "a", 3)]
    monkeypatch.setattr(identity, "patient_identity_clusters", lambda *_: spark.createDataFrame(
        clusters, "site string, person_id long, cluster_site string, cluster_person_id long"))
    schema = ("patient_program_id long, site string, uuid string, patient_id long, program_id int, date_enrolled timestamp_ntz, "
              "date_completed timestamp_ntz, location_id long, voided int, states array<struct<patient_state_id:long,state:int,"
              "start_date:date,end_date:date,voided:int>>")
    monkeypatch.setattr(identity, "tables", lambda *_: {"patient_program": spark.createDataFrame(programs, schema)})
    found = {r.from_person_id: (r.to_site, r.to_person_id, r.transfer_in_date) for r in identity.transfer_linkage(spark, "").collect()}
    assert found == {1: ("b", 11, dt.date(2020, 5, 1)), 2: (None, None, None), 3: (None, None, None)}


def test_pickups_after_the_run_date_do_not_change_features(spark):
    schema = "location_uuid string, patient_uuid string, uuid string, pickup_date date, next_scheduled date"
    day = dt.date(2022, 1, 1)
    rows = [("l", "p", f"u{k}", day + dt.timedelta(30 * k), day + dt.timedelta(30 * k + 30)) for k in range(3)]
    later = [("l", "p", "u9", dt.date(2022, 6, 1), None), ("l", "p", "u8", dt.date(2099, 1, 1), None)]
    before, after = (sorted(map(tuple, models.pickup_features(spark.createDataFrame(r, schema), "2022-04-01", 28).collect()))
                     for r in (rows, rows + later))
    assert before == after and len(before) == 3


def test_every_file_of_a_table_is_checked(spark, sf0001, scratch):
    forms = SourceTables(spark, sf0001)["encounter_form"]
    forms.write.parquet(f"{scratch}/forms")
    check_schema(spark, f"{scratch}/forms", "encounter_form")
    forms.drop("name").write.mode("append").parquet(f"{scratch}/forms")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{scratch}/forms", "encounter_form")
