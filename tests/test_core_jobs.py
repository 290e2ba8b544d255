"""Core jobs compared with their expected-result SQL over the sf0.01 tables."""

import pytest

from carebridge.plans import analytics, facts, patient_index, registry, signals
from tests.compare import assert_same

CASES = [
    (registry.default_location, registry.DEFAULT_LOCATION_SQL),
    (registry.encoding_repair, registry.ENCODING_REPAIR_SQL),
    (signals.art_start_date, signals.ART_START_DATE_SQL),
    (signals.latest_appointment, signals.LATEST_APPOINTMENT_SQL),
    (signals.open_exit_state, signals.OPEN_EXIT_STATE_SQL),
    (signals.cause_of_death, signals.CAUSE_OF_DEATH_SQL),
    (signals.current_demographics, signals.CURRENT_DEMOGRAPHICS_SQL),
    (facts.visit_extract, facts.VISIT_SQL),
    (facts.drug_pickup_extract, facts.PICKUP_SQL),
    (facts.viral_load_extract, facts.VIRAL_LOAD_SQL),
    (facts.program_history_extract, facts.PROGRAM_SQL),
    (facts.phone_extract, facts.PHONE_SQL),
    (patient_index.patient_master, patient_index.PATIENT_INDEX_SQL),
    (patient_index.patient_extract, patient_index.PATIENT_EXTRACT_SQL),
    (patient_index.patients_by_site, patient_index.PATIENTS_BY_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    n = assert_same(job(spark, sf001), sql, sf001)
    assert n > 0


ANALYTICS = [
    (analytics.cohort_status_by_site, analytics.COHORT_STATUS_BY_SITE_SQL),
    (analytics.new_on_art_by_month, analytics.NEW_ON_ART_BY_MONTH_SQL),
    (analytics.start_signal_breakdown, analytics.START_SIGNAL_BREAKDOWN_SQL),
    (analytics.start_cohort_outcomes, analytics.START_COHORT_OUTCOMES_SQL),
    (analytics.age_sex_breakdown, analytics.AGE_SEX_BREAKDOWN_SQL),
    (analytics.cohort_consistency_flags, analytics.COHORT_CONSISTENCY_FLAGS_SQL),
    (analytics.death_summary, analytics.DEATH_SUMMARY_SQL),
    (analytics.latest_viral_load, analytics.LATEST_VIRAL_LOAD_SQL),
    (analytics.viral_load_coverage, analytics.VIRAL_LOAD_COVERAGE_SQL),
    (analytics.viral_suppression_by_site, analytics.VIRAL_SUPPRESSION_BY_SITE_SQL),
    (analytics.time_to_first_viral_load, analytics.TIME_TO_FIRST_VIRAL_LOAD_SQL),
    (analytics.defaulter_tracing_list, analytics.DEFAULTER_TRACING_LIST_SQL),
    (analytics.appointment_calendar, analytics.APPOINTMENT_CALENDAR_SQL),
    (analytics.transfer_flows, analytics.TRANSFER_FLOWS_SQL),
    (analytics.location_coverage, analytics.LOCATION_COVERAGE_SQL),
    (analytics.viral_load_due_list, analytics.VIRAL_LOAD_DUE_LIST_SQL),
    (analytics.patient_index_diff, analytics.PATIENT_INDEX_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", ANALYTICS, ids=[c[0].__name__ for c in ANALYTICS])
def test_analytics_match_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
