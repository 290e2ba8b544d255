"""Hand-derived results on the tiny data set of tests/fixtures.py."""

import datetime as dt

import pytest

from carebridge.plans import facts, patient_index, quality, refresh, signals
from tests.fixtures import golden_tables

D = dt.date


@pytest.fixture(scope="module")
def src(spark):
    return golden_tables(spark)


def test_patient_index(spark, src):
    rows = {(r.location_uuid, r.patientid): r for r in patient_index.patient_master(spark, src).collect()}
    assert set(rows) == {("loc-a-1", 1), ("loc-a-1", 2), ("loc-b-2", 1)}
    a1, a2, b1 = rows[("loc-a-1", 1)], rows[("loc-a-1", 2)], rows[("loc-b-2", 1)]
    assert (a1.data_inicio_tarv, a1.idade_actual, a1.activo_33_dia, a1.programa_tarv, a1.dead) == (
        D(2021, 1, 10), 32, "ACTIVO EM TARV", None, 0)
    assert a1.full_name == "Ana  Teste" and a1.identifier == "X-1 " and a1.uuid == "a-p1"
    assert (a2.data_inicio_tarv, a2.idade_actual, a2.activo_33_dia, a2.programa_tarv, a2.dead, a2.death_date,
            a2.cause_of_death) == (D(2015, 5, 5), 42, "ABANDONO NAO NOTIFICADO", "OBITOU", 1, D(2022, 3, 20), "Causa")
    assert (b1.data_inicio_tarv, b1.idade_actual, b1.activo_33_dia) == (D(2022, 3, 15), 12, "ABANDONO NAO NOTIFICADO")
    assert a2.full_name == "  " and a2.identifier is None


def test_start_sources(spark, src):
    got = {(r.site, r.patient_id): r.start_source for r in signals.art_start_date(spark, src).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("b", 1): 4}


def test_facts(spark, src):
    assert [r.uuid for r in facts.visit_extract(spark, src).collect()] == ["o4"]
    pickups = {r.uuid: r.next_scheduled for r in facts.drug_pickup_extract(spark, src).collect()}
    assert pickups == {"o2": D(2022, 3, 4), "o5": None}
    vl = {r.uuid: (r.viral_load_value, r.viral_load_type, r.origem_result)
          for r in facts.viral_load_extract(spark, src).collect()}
    assert vl == {"o6": ("1000", "Numerico", None), "o7": ("Indectetavel", "Qualitativa", None)}
    prog = sorted((r.estado, r.data_saida, r.uuid) for r in facts.program_history_extract(spark, src).collect())
    assert prog == [("ACTIVO NO PROGRAMA", D(2022, 3, 20), "pp-1"), ("OBITOU", None, "pp-1")]
    phones = [(r.patient_uuid, r.value) for r in facts.phone_extract(spark, src).collect()]
    assert phones == [("a-p3", "840000000")]


def test_registry_and_errors(spark, src, scratch):
    reg = {r.db_name: (r.location_id, r.name, r.description)
           for r in refresh.site_registry_refresh(spark, src, scratch).collect()}
    assert reg == {"a": (1, "Loc A", "Centro de Saúde A"), "b": (2, "loc b  ", None)}
    errors = {(r.site, r.reason) for r in quality.site_error_log(spark, src).collect()}
    assert errors == {("c", "no default location")}
