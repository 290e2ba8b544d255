"""How the number of patients on treatment at each site moves from one date to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import date_lit
from carebridge.operators import cohort
from carebridge.plans.sql_parts import APPOINTMENT, DEATH, EXIT, HOME, START, with_ctes
from carebridge.sources.store import tables

KEYS = ["site", "patient_id"]


def _standing(src, as_of, suffix: str, book: Codebook) -> DataFrame:
    """Per patient with any evidence by ``as_of``: had therapy started, is a booked date still valid, and which exit
    state is open."""
    signals = cohort.with_retention(cohort.with_start(cohort.patient_signals(src, as_of, book)), as_of, book.grace_days, book)
    exits = cohort.open_exit_state(src, as_of, book).select(*KEYS, "state")
    return signals.join(exits, KEYS, "full").select(
        *KEYS, F.col("start_ts").isNotNull().alias(f"started_{suffix}"),
        F.coalesce(F.col("status") == book.active_label, F.lit(False)).alias(f"active_{suffix}"),
        F.col("state").alias(f"exit_{suffix}"))


def treatment_flow_statement(spark: SparkSession, store, from_date="2022-01-01", to_date="2022-04-01",
                             book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Per site, the patients in care on both dates and why the numbers differ.

    A patient is in care when therapy has started, the latest booked date is not missed by more than the grace period, no exit
    state is open and no death is recorded before the date. ``opening + started + returned - died - transferred_out -
    other_exit - lost`` equals ``closing``. Sites with nobody in care on either date have no row.
    """
    src = tables(spark, store)
    deaths = cohort.cause_of_death(src, book).select("site", F.col("person_id").alias("patient_id"), "death_date")
    both = (_standing(src, from_date, "from", book).join(_standing(src, to_date, "to", book), KEYS, "full")
            .join(deaths, KEYS, "left"))

    def in_care(suffix, date):
        dead = F.coalesce(F.col("death_date") < date_lit(date), F.lit(False))
        on_treatment = F.col(f"started_{suffix}") & F.col(f"active_{suffix}") & F.col(f"exit_{suffix}").isNull()
        return F.coalesce(on_treatment, F.lit(False)) & ~dead

    started_before = F.coalesce("started_from", F.lit(False))
    reason = (F.when(F.col("death_date") < date_lit(to_date), "died")
              .when(F.col("exit_to") == book.transfer_out_state, "transferred_out")
              .when(F.col("exit_to").isNotNull(), "other_exit").otherwise("lost"))
    opening, closing = F.col("opening"), F.col("closing")
    moves = (both.select("site", in_care("from", from_date).alias("opening"), in_care("to", to_date).alias("closing"),
                         F.when(started_before, "returned").otherwise("started").alias("came"), reason.alias("left"))
             .where(opening | closing))
    came = {name: closing & ~opening & (F.col("came") == name) for name in ("started", "returned")}
    left = {name: opening & ~closing & (F.col("left") == name)
            for name in ("died", "transferred_out", "other_exit", "lost")}
    columns = {"opening": opening, **came, **left, "closing": closing}
    return moves.groupBy("site").agg(*[F.count_if(c).alias(name) for name, c in columns.items()])


# Expected-result SQL (DuckDB) at the default parameters.
def _in_care(date: str) -> str:
    return f"""
SELECT s.site, s.patient_id FROM start_{date[5:7]} s JOIN appt_{date[5:7]} a USING (site, patient_id)
WHERE a.status = 'ACTIVO EM TARV'
  AND NOT EXISTS (SELECT 1 FROM exits_{date[5:7]} x WHERE x.site = s.site AND x.patient_id = s.patient_id)
  AND NOT EXISTS (SELECT 1 FROM death d WHERE d.site = s.site AND d.person_id = s.patient_id
                  AND d.death_date < DATE '{date}')"""


TREATMENT_FLOW_SQL = with_ctes([
    ("home", HOME), ("death", DEATH),
    ("start_01", START.format(as_of="2022-01-01")), ("start_04", START.format(as_of="2022-04-01")),
    ("appt_01", APPOINTMENT.format(as_of="2022-01-01", grace=28)),
    ("appt_04", APPOINTMENT.format(as_of="2022-04-01", grace=28)),
    ("exits_01", EXIT.format(as_of="2022-01-01")), ("exits_04", EXIT.format(as_of="2022-04-01")),
    ("o", _in_care("2022-01-01")), ("c", _in_care("2022-04-01")),
    ("m", """
SELECT site, patient_id, (site, patient_id) IN (SELECT (site, patient_id) FROM o) AS was,
       (site, patient_id) IN (SELECT (site, patient_id) FROM c) AS is_now
FROM (SELECT * FROM o UNION SELECT * FROM c)"""),
    ("r", """
SELECT m.*, s.start_ts IS NOT NULL AS before, coalesce(d.death_date < DATE '2022-04-01', false) AS dead, x.state
FROM m LEFT JOIN start_01 s USING (site, patient_id) LEFT JOIN exits_04 x USING (site, patient_id)
LEFT JOIN death d ON d.site = m.site AND d.person_id = m.patient_id"""),
], """
SELECT site, count(*) FILTER (was) AS opening, count(*) FILTER (NOT was AND NOT before) AS started,
       count(*) FILTER (NOT was AND before) AS returned, count(*) FILTER (NOT is_now AND dead) AS died,
       count(*) FILTER (NOT is_now AND NOT dead AND state = 7) AS transferred_out,
       count(*) FILTER (NOT is_now AND NOT dead AND state <> 7) AS other_exit,
       count(*) FILTER (NOT is_now AND NOT dead AND state IS NULL) AS lost, count(*) FILTER (is_now) AS closing
FROM r GROUP BY site""")
