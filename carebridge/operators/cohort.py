"""Per-patient signals of the therapy cohort: start date, latest booked date, open exit state and death.

All signals are computed for every site at once. Observations are joined to their encounters once, and the
start-date and appointment evidence is reduced by one grouped aggregation per (site, patient): partial
aggregation before the shuffle keeps a patient with a very large history from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import cutoff_ts, date_lit, days_late
from carebridge.functions.labels import state_label
from carebridge.operators.common import patient_keys
from carebridge.operators.registry import home_keys
from carebridge.sources.tables import SourceTables

START_SOURCES = {1: "regimen answer", 2: "recorded start date", 3: "enrolment", 4: "first pickup"}


def home_encounters(src: SourceTables, home: DataFrame, types) -> DataFrame:
    """Live encounters of the given types recorded at their site's home location."""
    enc = src["encounter"].where((F.col("voided") == 0) & F.col("encounter_type").isin(list(types)))
    return enc.join(home.select("site", "location_id"), ["site", "location_id"], "left_semi")


def patient_signals(src: SourceTables, as_of, book: Codebook = DEFAULT_CODEBOOK, *,
                    start: bool = True, appointment: bool = True, home: DataFrame | None = None,
                    restrict: bool = True) -> DataFrame:
    """One row per (site, patient_id) with any start or appointment evidence up to ``as_of``.

    Columns s1..s4 are the earliest timestamps of the four start signals (regimen answer, recorded start date,
    program enrolment, first pickup); next_ts is the latest booked consultation or pickup date. Only live
    encounters, observations and enrolments at the home location count, for persons whose patient record is
    live (``restrict=False`` leaves that last check to a caller that joins live patients anyway).
    """
    home = home if home is not None else home_keys(src, book)
    cut = cutoff_ts(as_of)
    types: set[int] = set()
    concepts: set[int] = set()
    if start:
        types |= set(book.start_date_types) | {book.pickup_type}
        concepts |= {book.regimen_concept, book.start_date_concept}
    if appointment:
        types |= set(book.appointment_types)
        concepts |= {book.next_visit_concept, book.next_pickup_concept}
    enc = home_encounters(src, home, sorted(types)).select(
        "site", "encounter_id", "patient_id", "encounter_type", "encounter_datetime")
    obs = (src["obs"].where((F.col("voided") == 0) & F.col("concept_id").isin(sorted(concepts)))
           .select("site", "encounter_id", "concept_id", "value_coded", "value_datetime"))
    # Encounters without observations still carry the first-pickup signal, hence the outer join.
    eo = enc.join(obs, ["site", "encounter_id"], "left" if start else "inner")
    etype, edt = F.col("encounter_type"), F.col("encounter_datetime")
    concept, vdt = F.col("concept_id"), F.col("value_datetime")
    null_ts = F.lit(None).cast("timestamp_ntz")
    cols = {}
    if start:
        cols["s1"] = F.when(etype.isin(list(book.start_signal_types)) & (edt <= cut)
                            & (concept == book.regimen_concept)
                            & (F.col("value_coded") == book.regimen_start_answer), edt)
        cols["s2"] = F.when(etype.isin(list(book.start_date_types)) & (concept == book.start_date_concept)
                            & vdt.isNotNull() & (vdt <= cut), vdt)
        cols["s3"] = null_ts
        cols["s4"] = F.when((etype == book.pickup_type) & (edt <= cut), edt)
    if appointment:
        cols["next_ts"] = F.when(etype.isin(list(book.appointment_types)) & (edt <= cut)
                                 & concept.isin(book.next_visit_concept, book.next_pickup_concept)
                                 & vdt.isNotNull(), vdt)
    rows = eo.select("site", "patient_id", *[c.alias(n) for n, c in cols.items()])
    rows = rows.where(F.coalesce(*[F.col(n) for n in cols]).isNotNull())
    if start:
        prog = (src["patient_program"]
                .where((F.col("voided") == 0) & (F.col("program_id") == book.art_program)
                       & (F.col("date_enrolled") <= cut))
                .join(home.select("site", "location_id"), ["site", "location_id"], "left_semi")
                .select("site", "patient_id", F.col("date_enrolled").alias("s3")))
        rows = rows.unionByName(prog, allowMissingColumns=True)
    aggs = []
    if start:
        aggs += [F.min(n).alias(n) for n in ("s1", "s2", "s3", "s4")]
    if appointment:
        aggs.append(F.max("next_ts").alias("next_ts"))
    per_patient = rows.groupBy("site", "patient_id").agg(*aggs)
    if not restrict:
        return per_patient
    return per_patient.join(patient_keys(src), ["site", "patient_id"], "left_semi")


def with_start(df: DataFrame) -> DataFrame:
    """Adds start_ts (earliest signal) and start_source (lowest signal number reaching it)."""
    start = F.least("s1", "s2", "s3", "s4")
    source = (F.when(F.col("s1") == start, 1).when(F.col("s2") == start, 2)
              .when(F.col("s3") == start, 3).otherwise(4))
    return df.withColumn("start_ts", start).withColumn("start_source", F.when(start.isNotNull(), source))


def with_retention(df: DataFrame, as_of, grace_days: int, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Adds days_late and status from next_ts."""
    late = days_late("next_ts", as_of)
    status = F.when(F.col("next_ts").isNull(), None).when(late <= grace_days, F.lit(book.active_label)) \
        .otherwise(F.lit(book.lost_label))
    return df.withColumn("days_late", late).withColumn("status", status)


def art_start_date(src: SourceTables, as_of="2022-04-01", book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each patient's therapy start date at the home location as of a date, from four kinds of evidence."""
    sig = with_start(patient_signals(src, as_of, book, appointment=False))
    return sig.where(F.col("start_ts").isNotNull()).select(
        "site", "patient_id", "start_ts", F.col("start_source").cast("int"))


def latest_appointment(src: SourceTables, as_of="2022-04-01", grace_days: int | None = None,
                       book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each patient's latest booked consultation or pickup date and the retention status it implies."""
    grace = book.grace_days if grace_days is None else grace_days
    sig = patient_signals(src, as_of, book, start=False)
    sig = with_retention(sig.where(F.col("next_ts").isNotNull()), as_of, grace, book)
    return sig.select("site", "patient_id", "next_ts", F.col("days_late").cast("int"), "status")


def open_exit_state(src: SourceTables, as_of="2022-04-01", book: Codebook = DEFAULT_CODEBOOK,
                    home: DataFrame | None = None, restrict: bool = True) -> DataFrame:
    """Each patient's open exit state (no end date, started by ``as_of``) in the therapy program at the home
    location; the latest start wins, then the highest state id."""
    home = home if home is not None else home_keys(src, book)
    prog = (src["patient_program"]
            .where((F.col("voided") == 0) & (F.col("program_id") == book.art_program))
            .join(home.select("site", "location_id"), ["site", "location_id"], "left_semi"))
    states = (prog.select("site", "patient_id", "patient_program_id", F.explode("states").alias("s"))
              .select("site", "patient_id", "patient_program_id", "s.*")
              .where((F.col("voided") == 0) & F.col("state").isin(list(book.exit_states))
                     & F.col("end_date").isNull() & (F.col("start_date") <= date_lit(as_of))))
    best = states.groupBy("site", "patient_id").agg(
        F.max(F.struct("start_date", "patient_state_id", "state", "patient_program_id")).alias("b"))
    if restrict:
        best = best.join(patient_keys(src), ["site", "patient_id"], "left_semi")
    return best.select("site", "patient_id", "b.state",
                       state_label(F.col("b.state"), book, book.exit_states).alias("label"),
                       "b.start_date", "b.patient_program_id")


def cause_of_death(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each person's recorded death: cause name in the configured locale, date, obs uuid and record count.

    The earliest record wins, then the lowest obs id. The concept dictionary is a fixed-size lookup and is
    broadcast.
    """
    # The concept dictionary holds each name once per site (a fixed-size lookup).
    names = (src["concept_name"].where(F.col("locale") == book.death_name_locale)
             .select("site", F.col("concept_name_id").alias("value_coded_name_id"), F.col("name").alias("cause")))
    deaths = (src["obs"]
              .where((F.col("concept_id") == book.cause_of_death_concept) & (F.col("voided") == 0)
                     & F.col("value_coded_name_id").isNotNull())
              .select("site", "person_id", "obs_id", "obs_datetime", "uuid", "value_coded_name_id")
              .join(F.broadcast(names), ["site", "value_coded_name_id"]))
    per_person = deaths.groupBy("site", "person_id").agg(
        F.min(F.struct("obs_datetime", "obs_id", "cause", "uuid")).alias("d"),
        F.count_distinct("obs_id").alias("records"))
    return per_person.select("site", "person_id", "d.cause", F.to_date("d.obs_datetime").alias("death_date"),
                             F.col("d.uuid").alias("obs_uuid"), "records")


def start_evidence(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Every start-date evidence value (site, patient_id, ts) without a cutoff, for live patients.

    A cohort as of date d holds exactly the patients whose earliest evidence value is at or before d, since
    each signal's cutoff applies to the value it contributes."""
    far = "9999-12-31"
    sig = patient_signals(src, far, book, appointment=False)
    # One row per patient with the four signal minima; their least is the earliest evidence.
    return sig.select("site", "patient_id", F.least("s1", "s2", "s3", "s4").alias("ts"))


def appointment_events(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Booked consultation or pickup dates with the time of their encounter (site, patient_id,
    encounter_datetime, value_datetime), under the same conditions as the latest appointment, without a
    cutoff."""
    home = home_keys(src, book)
    enc = home_encounters(src, home, book.appointment_types).select(
        "site", "encounter_id", "patient_id", "encounter_datetime")
    obs = (src["obs"].where((F.col("voided") == 0)
                            & F.col("concept_id").isin(book.next_visit_concept, book.next_pickup_concept)
                            & F.col("value_datetime").isNotNull())
           .select("site", "encounter_id", "value_datetime"))
    ev = enc.join(obs, ["site", "encounter_id"]).select("site", "patient_id", "encounter_datetime", "value_datetime")
    return ev.join(patient_keys(src), ["site", "patient_id"], "left_semi")
