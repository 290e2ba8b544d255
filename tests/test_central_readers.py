"""Jobs that read the central tables back, and jobs about moves between clinics and repeat tests."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carebridge.plans import identity, transfers, viral_follow_up
from carebridge.plans.patient_index import patient_master
from carebridge.sources import central
from carebridge.sources.store import tables
from tests.compare import assert_same


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def rows_scanned(df):
    """How many rows the scans of a plan gave to the rest of it."""
    df.collect()

    def visit(node):
        children = node.children()
        found = sum(visit(children.apply(k)) for k in range(children.size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.getClass().getSimpleName().endswith("QueryStageExec"):
            return visit(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            found += node.metrics().apply("numOutputRows").value()
        return found

    return visit(df._jdf.queryExecution().executedPlan())


def test_unrecorded_transfers_by_hand(spark, sf001):
    records = identity.person_records(spark, sf001).collect()
    people = defaultdict(list)
    for record in records:
        people[record.person].append(record)
    expected = []
    for own in people.values():
        for lost in own:
            if lost.activo_33_dia != "ABANDONO NAO NOTIFICADO" or lost.exit_label == "TRANSFERIDO PARA" or any(r.dead for r in own):
                continue
            there = [r for r in own if r.active and r.location_uuid != lost.location_uuid]
            if there:
                now = min(there, key=lambda r: (dt.datetime.max - r.next_ts, r.location_uuid, r.patientid))
                expected.append((lost.location_uuid, lost.patientid, lost.exit_label,
                                 lost.next_ts and lost.next_ts.date(), now.location_uuid, now.patientid))
    assert expected and _rows(transfers.unrecorded_transfers(spark, sf001)) == sorted(expected, key=str)


def test_follow_up_equals_its_sql(spark, sf001):
    assert assert_same(viral_follow_up.unsuppressed_follow_up(spark, sf001), viral_follow_up.UNSUPPRESSED_FOLLOW_UP_SQL, sf001) > 0
