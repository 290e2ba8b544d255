"""Cohort and care analytics built on the patient index and the fact extracts.

Each job is one declarative plan over all sites. Aggregations run with partial (map-side) aggregation, so a
site or patient holding a large share of the rows does not concentrate work before the shuffle; the only
per-patient ordered work (consecutive pickups or visits) runs on rows already reduced to one per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import date_lit, month_start
from carebridge.operators import cohort, facts
from carebridge.plans.patient_index import patient_master, patient_profile
from carebridge.plans.sql_parts import APPOINTMENT, DEATH, EXIT, HOME, START, fact_ctes, index_ctes, with_ctes
from carebridge.sources.store import tables

DEFAULT_AS_OF = "2022-04-01"
ACTIVE = DEFAULT_CODEBOOK.active_label
LOST = DEFAULT_CODEBOOK.lost_label


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1)).cast("long")


def start_with_uuids(src, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """art_start_date rows with the person's uuid (patient_uuid) and the home location uuid."""
    from carebridge.operators.common import persons
    from carebridge.operators.registry import home_keys
    start = cohort.art_start_date(src, as_of, book)
    people = persons(src, columns=(F.col("uuid").alias("patient_uuid"),))
    home = home_keys(src, book).select("site", "location_uuid")
    return start.join(people, ["site", "patient_id"]).join(home, "site")


def cohort_status_by_site(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                          book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Per site: therapy patients, active, lost, dead, in an exit state, and retained (active, alive, no exit)."""
    idx = patient_master(spark, store, as_of, book)
    active = F.col("activo_33_dia") == book.active_label
    return idx.groupBy("location_uuid").agg(
        F.count(F.lit(1)).alias("patients"),
        _count_if(active).alias("active"),
        _count_if(F.col("activo_33_dia") == book.lost_label).alias("lost"),
        _count_if(F.col("dead") == 1).alias("dead"),
        _count_if(F.col("programa_tarv").isNotNull()).alias("exit_state"),
        _count_if(active & (F.col("dead") == 0) & F.col("programa_tarv").isNull()).alias("retained"))


def new_on_art_by_month(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                        book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Patients starting therapy per site and calendar month."""
    start = cohort.art_start_date(tables(spark, store), as_of, book)
    return (start.groupBy("site", month_start(F.to_date("start_ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("new_patients")))


def start_signal_breakdown(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                           book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Per site, how many start dates each kind of evidence sets, and its share of the site's patients."""
    start = cohort.art_start_date(tables(spark, store), as_of, book)
    counts = start.groupBy("site", "start_source").agg(F.count(F.lit(1)).alias("patients"))
    totals = start.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    return (counts.join(totals, "site")
            .select("site", "start_source", "patients", (F.col("patients") / F.col("total")).alias("share")))


def start_cohort_outcomes(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                          book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Outcomes on ``as_of`` of the patients who started therapy in each year, per site."""
    idx = patient_master(spark, store, as_of, book)
    dead = F.col("dead") == 1
    active = (F.col("activo_33_dia") == book.active_label) & ~dead & F.col("programa_tarv").isNull()
    transferred = ~dead & F.coalesce(F.col("programa_tarv") == book.state_labels[book.transfer_out_state],
                                     F.lit(False))
    return idx.groupBy("location_uuid", F.year("data_inicio_tarv").alias("start_year")).agg(
        F.count(F.lit(1)).alias("started"),
        _count_if(active).alias("active"),
        _count_if(dead).alias("dead"),
        _count_if(transferred).alias("transferred_out"),
        _count_if(~dead & ~active & ~transferred).alias("other"))


def sex_group() -> F.Column:
    """'F', 'M' or 'U' (anything else) from the index column ``gender``."""
    g = F.upper(F.trim(F.col("gender")))
    return F.when(g.isin("F", "M"), g).otherwise(F.lit("U"))


def age_band() -> F.Column:
    """The reporting age band from the index column ``idade_actual``."""
    age = F.col("idade_actual")
    return (F.when(age.isNull() | (age < 0), "unknown").when(age <= 14, "0-14").when(age <= 24, "15-24")
            .when(age <= 49, "25-49").otherwise("50+"))


def age_sex_breakdown(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                      book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Therapy and active patients per site by sex and age band."""
    idx = patient_master(spark, store, as_of, book)
    return idx.groupBy("location_uuid", sex_group().alias("sex"), age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("patients"),
        _count_if(F.col("activo_33_dia") == book.active_label).alias("active"))


def cohort_consistency_flags(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                             book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Index rows whose facts contradict each other, one row per flag that holds."""
    idx = patient_master(spark, store, as_of, book)
    flags = {
        "dead_but_active": (F.col("dead") == 1) & (F.col("activo_33_dia") == book.active_label),
        "died_state_without_death": (F.col("programa_tarv") == book.state_labels[10]) & (F.col("dead") == 0),
        "born_after_start": F.col("birth_date") > F.col("data_inicio_tarv"),
        "implausible_age": (F.col("idade_actual") < 0) | (F.col("idade_actual") > 110),
        "no_name": F.col("given_name").isNull() & F.col("family_name").isNull(),
        "no_identifier": F.col("identifier").isNull(),
    }
    arr = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in flags.items()]),
                   lambda x: x.isNotNull())
    return idx.select("location_uuid", "patientid", F.explode(arr).alias("flag"))


def patient_index_diff(spark: SparkSession, store, old_as_of="2022-03-01", new_as_of=DEFAULT_AS_OF,
                       book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Patients added, removed and changed (with the changed column names) between two run dates."""
    src = tables(spark, store)
    old = patient_master(spark, src, old_as_of, book)
    new = patient_master(spark, src, new_as_of, book)
    keys = ["location_uuid", "patientid"]
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*values).alias("o"), F.lit(True).alias("in_old"))
    n = new.select(*keys, F.struct(*values).alias("n"), F.lit(True).alias("in_new"))
    j = o.join(n, keys, "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in values]),
                         lambda x: x.isNotNull())
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    empty = F.array().cast("array<string>")
    cols = F.when(change == "changed", F.array_sort(differing)).otherwise(empty)
    return (j.select(*keys, change.alias("change"), cols.alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def death_summary(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Deaths per site, cause and year."""
    d = cohort.cause_of_death(tables(spark, store), book)
    return d.groupBy("site", "cause", F.year("death_date").alias("year")).agg(F.count(F.lit(1)).alias("deaths"))


def latest_viral_load_rows(vl: DataFrame) -> DataFrame:
    """Each patient's most recent viral-load row per location: latest date, numeric before coded, smallest uuid."""
    order = F.struct((-F.datediff("data_cv", F.lit("1970-01-01").cast("date"))).alias("k1"),
                     F.when(F.col("viral_load_type") == DEFAULT_CODEBOOK.numeric_result_label, 0)
                     .otherwise(1).alias("k2"),
                     F.col("uuid").alias("k3"), "viral_load_value", "viral_load_type", "data_cv")
    per = vl.groupBy("location_uuid", "patient_uuid").agg(
        F.min(order).alias("b"), F.count(F.lit(1)).alias("results"))
    return per.select("location_uuid", "patient_uuid", "b.data_cv", "b.viral_load_value", "b.viral_load_type",
                      F.col("b.k3").alias("uuid"), "results")


def latest_viral_load(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each patient's most recent viral-load result per site, with the patient's number of results."""
    return latest_viral_load_rows(facts.viral_loads(tables(spark, store), book))


def viral_load_coverage(spark: SparkSession, store, as_of=DEFAULT_AS_OF, min_days: int = 180,
                        window_days: int = 365, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Per site, the share of established active patients with a viral-load result in the past window."""
    src = tables(spark, store)
    idx = patient_master(spark, src, as_of, book)
    eligible = (idx.where((F.col("activo_33_dia") == book.active_label)
                          & (F.datediff(date_lit(as_of), F.col("data_inicio_tarv")) >= min_days))
                .select("location_uuid", F.col("uuid").alias("patient_uuid")))
    recent = (facts.viral_loads(src, book)
              .where((F.col("data_cv") >= F.date_sub(date_lit(as_of), window_days))
                     & (F.col("data_cv") < date_lit(as_of)))
              .select("location_uuid", "patient_uuid").distinct().withColumn("hit", F.lit(1)))
    j = eligible.join(recent, ["location_uuid", "patient_uuid"], "left")
    out = j.groupBy("location_uuid").agg(F.count(F.lit(1)).alias("eligible"),
                                         F.count("hit").cast("long").alias("covered"))
    return out.withColumn("coverage", F.col("covered") / F.col("eligible"))


def viral_suppression_by_site(spark: SparkSession, store, as_of=DEFAULT_AS_OF, window_days: int = 365,
                              threshold: float = 1000.0, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Per site, recently tested patients whose latest result is suppressed, unsuppressed or unknown."""
    last = latest_viral_load_rows(facts.viral_loads(tables(spark, store), book))
    last = last.where((F.col("data_cv") >= F.date_sub(date_lit(as_of), window_days))
                      & (F.col("data_cv") < date_lit(as_of)))
    value = F.col("viral_load_value")
    number = value.try_cast("double")
    labels = list(book.viral_load_labels.values())
    suppressed = (number < threshold) | value.isin(labels)
    unsuppressed = number >= threshold
    out = last.groupBy("location_uuid").agg(
        F.count(F.lit(1)).alias("tested"), _count_if(suppressed).alias("suppressed"),
        _count_if(unsuppressed).alias("unsuppressed"), _count_if(value == "").alias("unknown"))
    denom = F.col("suppressed") + F.col("unsuppressed")
    return out.withColumn("rate", F.when(denom > 0, F.col("suppressed") / denom))


def time_to_first_viral_load(spark: SparkSession, store, as_of=DEFAULT_AS_OF,
                             book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Days from each patient's therapy start to the first viral-load result after it."""
    src = tables(spark, store)
    prof = start_with_uuids(src, as_of, book).select(
        "location_uuid", "patient_uuid", F.to_date("start_ts").alias("start_date"))
    vl = facts.viral_loads(src, book).where(F.col("data_cv") < date_lit(as_of)).select(
        "location_uuid", "patient_uuid", "data_cv").distinct()  # combined before the join, which can't split a hot patient
    keys = ["location_uuid", "patient_uuid"]
    j = prof.join(vl, keys, "left")
    first = j.groupBy(*keys, "start_date").agg(
        F.min(F.when(F.col("data_cv") >= F.col("start_date"), F.col("data_cv"))).alias("first_vl_date"))
    return first.select(*keys, "start_date", "first_vl_date",
                        F.datediff("first_vl_date", "start_date").alias("days_to_first_vl"))


def defaulter_tracing_list(spark: SparkSession, store, as_of=DEFAULT_AS_OF, min_late: int = 1,
                           max_late: int = 60, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Living patients without an exit state who recently missed their booked date, with their phones."""
    src = tables(spark, store)
    prof = patient_profile(src, as_of, book)
    due = prof.where((F.col("dead") == 0) & F.col("exit_label").isNull()
                     & F.col("days_late").between(min_late, max_late))
    due = due.select("location_uuid", F.col("patient_id").alias("patientid"), "full_name",
                     F.to_date("next_ts").alias("next_date"), F.col("days_late").cast("int"),
                     F.col("uuid").alias("patient_uuid"))
    ph = (facts.phones(src, book).groupBy("location_uuid", "patient_uuid")
          .agg(F.array_sort(F.collect_set("value")).alias("phones")))
    j = due.join(ph, ["location_uuid", "patient_uuid"], "left")
    return j.select("location_uuid", "patientid", "full_name", "next_date", "days_late",
                    F.coalesce("phones", F.array().cast("array<string>")).alias("phones"))


def appointment_calendar(spark: SparkSession, store, as_of=DEFAULT_AS_OF, days: int = 14,
                         book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Expected arrivals per site and day over the coming ``days`` days, from the latest booked dates."""
    appt = cohort.latest_appointment(tables(spark, store), as_of, book=book)
    day = F.to_date("next_ts")
    start = date_lit(as_of)
    return (appt.where((day >= start) & (day <= F.date_add(start, days - 1)))
            .groupBy("site", day.alias("day")).agg(F.count(F.lit(1)).alias("expected")))


def transfer_flows(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Monthly counts of distinct patients transferred out of and into each site's therapy program."""
    prog = tables(spark, store)["patient_program"].where(
        (F.col("voided") == 0) & (F.col("program_id") == book.art_program))
    st = (prog.select("site", "patient_id", F.explode("states").alias("s"))
          .where((F.col("s.voided") == 0) & F.col("s.start_date").isNotNull()
                 & F.col("s.state").isin(book.transfer_out_state, book.transfer_in_state))
          .select("site", "patient_id", F.col("s.state").alias("state"),
                  month_start(F.col("s.start_date")).alias("month"))
          .distinct())
    return st.groupBy("site", "month").agg(
        _count_if(F.col("state") == book.transfer_out_state).alias("transfers_out"),
        _count_if(F.col("state") == book.transfer_in_state).alias("transfers_in"))


def location_coverage(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Live encounters and patients per site and location, and whether the location is the home location."""
    from carebridge.operators.registry import home_keys
    src = tables(spark, store)
    enc = (src["encounter"].where(F.col("voided") == 0)
           .select("site", "location_id", "encounter_id", "patient_id").distinct())
    per = enc.groupBy("site", "location_id").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    home = home_keys(src, book).select("site", F.col("location_id").alias("home_id"))
    j = per.join(home, "site", "left")
    return j.select("site", "location_id", "encounters", "patients",
                    F.coalesce(F.col("location_id") == F.col("home_id"), F.lit(False)).alias("is_home"))


def retention_series(spark: SparkSession, store, first="2021-01-01", last="2022-04-01",
                     grace_days: int = 28, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Cohort size and active count per site on the first day of each month from ``first`` to ``last``, each
    as if the index had been computed on that day.

    Instead of recomputing the cohort once per month, each piece of evidence is turned into the range of months
    it affects: a patient belongs to the cohort from the first month start on or after their earliest start
    evidence, and a booked date keeps a patient active from the month start after its encounter up to the
    booked date plus the grace period. The months are then counted, so the cost does not grow with the number
    of months times the history.
    """
    src = tables(spark, store)
    day, hi = date_lit(first), date_lit(last)
    lo = F.when(F.trunc(day, "month") == day, day).otherwise(F.add_months(F.trunc(day, "month"), 1))

    def ceil_day(ts):
        d = F.to_date(ts)
        return F.when(ts == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))

    def month_on_or_after(d):
        m = F.trunc(d, "month")
        return F.greatest(F.when(m == d, m).otherwise(F.add_months(m, 1)), lo)

    entry = (cohort.start_evidence(src, book).groupBy("site", "patient_id")
             .agg(F.min("ts").alias("e"))
             .select("site", "patient_id", month_on_or_after(ceil_day(F.col("e"))).alias("from_month"))
             .where(F.col("from_month") <= hi))
    entered = entry.groupBy("site", "from_month").agg(F.count(F.lit(1)).alias("n"))
    months = (entered.groupBy("site").agg(F.min("from_month").alias("m0"))
              .select("site", F.explode(F.sequence("m0", hi, F.expr("INTERVAL 1 MONTH"))).alias("as_of")))
    w = Window.partitionBy("site").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = (months.join(entered.withColumnRenamed("from_month", "as_of"), ["site", "as_of"], "left")
             .withColumn("cohort", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long"))
             .select("site", "as_of", "cohort"))
    events = cohort.appointment_events(src, book)
    first_month = month_on_or_after(ceil_day(F.col("encounter_datetime")))
    last_month = F.least(F.trunc(F.date_add(F.to_date("value_datetime"), grace_days), "month"), hi)
    active_months = (events.select("site", "patient_id", first_month.alias("m1"), last_month.alias("m2"))
                     .where(F.col("m1") <= F.col("m2"))
                     .select("site", "patient_id",
                             F.explode(F.sequence("m1", "m2", F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
                     .distinct())
    active_months = active_months.join(entry, ["site", "patient_id"]).where(
        (F.col("as_of") >= F.col("from_month")) & (F.col("as_of") <= hi))
    active = active_months.groupBy("site", "as_of").agg(F.count(F.lit(1)).alias("active"))
    out = sizes.join(active, ["site", "as_of"], "left")
    return out.select("site", "as_of", "cohort", F.coalesce("active", F.lit(0)).cast("long").alias("active")) \
        .where(F.col("cohort") >= 1)


def chart_review_sample(spark: SparkSession, store, as_of=DEFAULT_AS_OF, per_site: int = 20, seed: int = 17,
                        book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """A repeatable uniform random sample of ``per_site`` index rows per site.

    Each row gets a pseudo-random key from a hash of the seed and the row's identity; the lowest keys per site
    are kept. The per-site limit is planned as a window group limit, so every task keeps only its own top
    rows before the shuffle and a large site never gathers all its rows in one task.
    """
    idx = patient_master(spark, store, as_of, book)
    key = F.xxhash64(F.lit(seed), F.col("location_uuid"), F.col("patientid"), F.col("uuid"))
    w = Window.partitionBy("location_uuid").orderBy(key, "patientid")
    return (idx.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= per_site)
            .select("location_uuid", "patientid", "uuid", "full_name", "activo_33_dia"))


# Expected-result SQL (DuckDB) at the default parameters, used by the tests.

COHORT_STATUS_BY_SITE_SQL = with_ctes(index_ctes(), """
SELECT location_uuid, count(*) AS patients,
       count(*) FILTER (WHERE activo_33_dia = 'ACTIVO EM TARV') AS active,
       count(*) FILTER (WHERE activo_33_dia = 'ABANDONO NAO NOTIFICADO') AS lost,
       count(*) FILTER (WHERE dead = 1) AS dead,
       count(*) FILTER (WHERE programa_tarv IS NOT NULL) AS exit_state,
       count(*) FILTER (WHERE activo_33_dia = 'ACTIVO EM TARV' AND dead = 0 AND programa_tarv IS NULL) AS retained
FROM idx GROUP BY location_uuid""")

NEW_ON_ART_BY_MONTH_SQL = with_ctes([("home", HOME), ("start", START.format(as_of="2022-04-01"))], """
SELECT site, CAST(date_trunc('month', start_ts) AS DATE) AS month, count(*) AS new_patients
FROM start GROUP BY ALL""")

START_SIGNAL_BREAKDOWN_SQL = with_ctes([("home", HOME), ("start", START.format(as_of="2022-04-01"))], """
SELECT site, start_source, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM start GROUP BY site, start_source""")

START_COHORT_OUTCOMES_SQL = with_ctes(index_ctes(), """
SELECT location_uuid, CAST(year(data_inicio_tarv) AS INTEGER) AS start_year, count(*) AS started,
       count(*) FILTER (WHERE activo_33_dia = 'ACTIVO EM TARV' AND dead = 0 AND programa_tarv IS NULL) AS active,
       count(*) FILTER (WHERE dead = 1) AS dead,
       count(*) FILTER (WHERE dead = 0 AND programa_tarv = 'TRANSFERIDO PARA') AS transferred_out,
       count(*) FILTER (WHERE dead = 0 AND programa_tarv IS DISTINCT FROM 'TRANSFERIDO PARA'
                        AND NOT (activo_33_dia = 'ACTIVO EM TARV' AND programa_tarv IS NULL)) AS other
FROM idx GROUP BY ALL""")

AGE_SEX_BREAKDOWN_SQL = with_ctes(index_ctes(), """
SELECT location_uuid,
       CASE WHEN upper(trim(gender)) IN ('F', 'M') THEN upper(trim(gender)) ELSE 'U' END AS sex,
       CASE WHEN idade_actual IS NULL OR idade_actual < 0 THEN 'unknown' WHEN idade_actual <= 14 THEN '0-14'
            WHEN idade_actual <= 24 THEN '15-24' WHEN idade_actual <= 49 THEN '25-49' ELSE '50+' END AS age_band,
       count(*) AS patients, count(*) FILTER (WHERE activo_33_dia = 'ACTIVO EM TARV') AS active
FROM idx GROUP BY ALL""")

COHORT_CONSISTENCY_FLAGS_SQL = with_ctes(index_ctes(), """
SELECT location_uuid, patientid, 'dead_but_active' AS flag FROM idx WHERE dead = 1 AND activo_33_dia = 'ACTIVO EM TARV'
UNION ALL SELECT location_uuid, patientid, 'died_state_without_death' FROM idx WHERE programa_tarv = 'OBITOU' AND dead = 0
UNION ALL SELECT location_uuid, patientid, 'born_after_start' FROM idx WHERE birth_date > data_inicio_tarv
UNION ALL SELECT location_uuid, patientid, 'implausible_age' FROM idx WHERE idade_actual < 0 OR idade_actual > 110
UNION ALL SELECT location_uuid, patientid, 'no_name' FROM idx WHERE given_name IS NULL AND family_name IS NULL
UNION ALL SELECT location_uuid, patientid, 'no_identifier' FROM idx WHERE identifier IS NULL""")

DEATH_SUMMARY_SQL = with_ctes([("d", DEATH)], """
SELECT site, cause, CAST(year(death_date) AS INTEGER) AS year, count(*) AS deaths FROM d GROUP BY ALL""")

_LATEST_VL = """
SELECT location_uuid, patient_uuid, data_cv, viral_load_value, viral_load_type, uuid, results FROM (
  SELECT *, row_number() OVER (PARTITION BY location_uuid, patient_uuid
                               ORDER BY data_cv DESC, CASE WHEN viral_load_type = 'Numerico' THEN 0 ELSE 1 END, uuid) AS rn,
         count(*) OVER (PARTITION BY location_uuid, patient_uuid) AS results
  FROM vls) WHERE rn = 1"""

LATEST_VIRAL_LOAD_SQL = with_ctes(fact_ctes(), _LATEST_VL)

VIRAL_LOAD_COVERAGE_SQL = with_ctes(index_ctes() + fact_ctes(home=False), """
SELECT i.location_uuid, count(*) AS eligible,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM vls v WHERE v.patient_uuid = i.uuid AND v.location_uuid = i.location_uuid
                                      AND v.data_cv >= DATE '2022-04-01' - INTERVAL 365 DAY AND v.data_cv < DATE '2022-04-01')) AS covered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM vls v WHERE v.patient_uuid = i.uuid AND v.location_uuid = i.location_uuid
                                      AND v.data_cv >= DATE '2022-04-01' - INTERVAL 365 DAY AND v.data_cv < DATE '2022-04-01'))
         / count(*) AS coverage
FROM idx i WHERE activo_33_dia = 'ACTIVO EM TARV' AND date_diff('day', data_inicio_tarv, DATE '2022-04-01') >= 180
GROUP BY i.location_uuid""")

_LABELS = ("'Nivel baixo de detencao', 'Indectetavel', 'Menor que 10 copias/ml', 'Menor que 20 copias/ml', "
           "'Menor que 40 copias/ml', 'Menor que 400 copias/ml', 'Menor que 839 copias/ml'")

VIRAL_SUPPRESSION_BY_SITE_SQL = with_ctes(fact_ctes() + [("last", _LATEST_VL)], f"""
SELECT location_uuid, count(*) AS tested,
       count(*) FILTER (WHERE TRY_CAST(viral_load_value AS DOUBLE) < 1000 OR viral_load_value IN ({_LABELS})) AS suppressed,
       count(*) FILTER (WHERE TRY_CAST(viral_load_value AS DOUBLE) >= 1000) AS unsuppressed,
       count(*) FILTER (WHERE viral_load_value = '') AS unknown,
       CASE WHEN count(*) FILTER (WHERE TRY_CAST(viral_load_value AS DOUBLE) IS NOT NULL OR viral_load_value IN ({_LABELS})) > 0
            THEN count(*) FILTER (WHERE TRY_CAST(viral_load_value AS DOUBLE) < 1000 OR viral_load_value IN ({_LABELS}))
                 / count(*) FILTER (WHERE TRY_CAST(viral_load_value AS DOUBLE) IS NOT NULL OR viral_load_value IN ({_LABELS})) END AS rate
FROM last WHERE data_cv >= DATE '2022-04-01' - INTERVAL 365 DAY AND data_cv < DATE '2022-04-01'
GROUP BY location_uuid""")

TIME_TO_FIRST_VIRAL_LOAD_SQL = with_ctes([("home", HOME), ("start", START.format(as_of="2022-04-01"))]
                                         + fact_ctes(home=False), """
SELECT h.uuid AS location_uuid, p.uuid AS patient_uuid, CAST(s.start_ts AS DATE) AS start_date,
       min(v.data_cv) AS first_vl_date,
       CAST(date_diff('day', CAST(s.start_ts AS DATE), min(v.data_cv)) AS INTEGER) AS days_to_first_vl
FROM start s JOIN (SELECT DISTINCT site, person_id, uuid FROM person) p ON p.site = s.site AND p.person_id = s.patient_id
JOIN home h ON h.site = s.site
LEFT JOIN vls v ON v.patient_uuid = p.uuid AND v.location_uuid = h.uuid AND v.data_cv >= CAST(s.start_ts AS DATE)
     AND v.data_cv < DATE '2022-04-01'
GROUP BY h.uuid, p.uuid, s.start_ts""")

DEFAULTER_TRACING_LIST_SQL = with_ctes(index_ctes() + [("ph", """
SELECT location_uuid, patient_uuid, list_sort(list_distinct(list(value))) AS phones FROM (
  SELECT p.uuid AS patient_uuid, a.value, h.uuid AS location_uuid
  FROM person_attribute a JOIN (SELECT DISTINCT site, person_id, uuid FROM person WHERE voided = 0) p
    ON p.site = a.site AND p.person_id = a.person_id JOIN home h ON h.site = a.site
  WHERE a.person_attribute_type_id = 9 AND a.voided = 0 AND a.value IS NOT NULL AND rtrim(a.value) <> '')
GROUP BY ALL""")], """
SELECT i.location_uuid, i.patientid, i.full_name, CAST(a.next_ts AS DATE) AS next_date, a.days_late,
       coalesce(ph.phones, []) AS phones
FROM idx i JOIN home h ON h.uuid = i.location_uuid
JOIN appt a ON a.site = h.site AND a.patient_id = i.patientid
LEFT JOIN ph ON ph.location_uuid = i.location_uuid AND ph.patient_uuid = i.uuid
WHERE i.dead = 0 AND i.programa_tarv IS NULL AND a.days_late BETWEEN 1 AND 60""")

APPOINTMENT_CALENDAR_SQL = with_ctes([("home", HOME), ("appt", APPOINTMENT.format(as_of="2022-04-01", grace=28))], """
SELECT site, CAST(next_ts AS DATE) AS day, count(*) AS expected FROM appt
WHERE CAST(next_ts AS DATE) BETWEEN DATE '2022-04-01' AND DATE '2022-04-14' GROUP BY ALL""")

TRANSFER_FLOWS_SQL = """
WITH st AS (SELECT site, patient_id, program_id, voided AS pvoided, UNNEST(states) AS s FROM patient_program),
q AS (SELECT DISTINCT site, patient_id, s.state AS state, CAST(date_trunc('month', s.start_date) AS DATE) AS month
      FROM st WHERE pvoided = 0 AND program_id = 2 AND s.voided = 0 AND s.start_date IS NOT NULL AND s.state IN (7, 29))
SELECT site, month, count(*) FILTER (WHERE state = 7) AS transfers_out, count(*) FILTER (WHERE state = 29) AS transfers_in
FROM q GROUP BY ALL"""

LOCATION_COVERAGE_SQL = with_ctes([("home", HOME)], """
SELECT e.site, e.location_id, count(*) AS encounters, count(DISTINCT e.patient_id) AS patients,
       coalesce(bool_or(h.location_id IS NOT NULL AND e.location_id = h.location_id), false) AS is_home
FROM (SELECT DISTINCT site, location_id, encounter_id, patient_id FROM encounter WHERE voided = 0) e
LEFT JOIN home h ON h.site = e.site
GROUP BY e.site, e.location_id""")



def viral_load_due_list(spark: SparkSession, store, as_of=DEFAULT_AS_OF, min_days: int = 180,
                        window_days: int = 365, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Established active patients, alive and without an exit state, without a viral-load result in the past window: who is due for a test,
    with the date of their last result (NULL if never tested) and their phone numbers."""
    src = tables(spark, store)
    prof = patient_profile(src, as_of, book)
    eligible = prof.where((F.col("activo_33_dia") == book.active_label)
                          & (F.datediff(date_lit(as_of), F.col("data_inicio_tarv")) >= min_days)
                          & (F.col("dead") == 0) & F.col("exit_label").isNull()).select(
        "location_uuid", F.col("patient_id").alias("patientid"), F.col("uuid").alias("patient_uuid"),
        "full_name", "data_inicio_tarv")
    vl = facts.viral_loads(src, book).where(F.col("data_cv") < date_lit(as_of))
    last = vl.groupBy("location_uuid", "patient_uuid").agg(F.max("data_cv").alias("last_result"))
    ph = (facts.phones(src, book).groupBy("location_uuid", "patient_uuid")
          .agg(F.array_sort(F.collect_set("value")).alias("phones")))
    keys = ["location_uuid", "patient_uuid"]
    due = (eligible.join(last, keys, "left")
           .where(F.col("last_result").isNull()
                  | (F.col("last_result") < F.date_sub(date_lit(as_of), window_days)))
           .join(ph, keys, "left"))
    return due.select("location_uuid", "patientid", "full_name", "data_inicio_tarv", "last_result",
                      F.coalesce("phones", F.array().cast("array<string>")).alias("phones"))


VIRAL_LOAD_DUE_LIST_SQL = with_ctes(index_ctes() + fact_ctes(home=False) + [("ph", """
SELECT location_uuid, patient_uuid, list_sort(list_distinct(list(value))) AS phones FROM (
  SELECT p.uuid AS patient_uuid, a.value, h.uuid AS location_uuid
  FROM person_attribute a JOIN (SELECT DISTINCT site, person_id, uuid FROM person WHERE voided = 0) p
    ON p.site = a.site AND p.person_id = a.person_id JOIN home h ON h.site = a.site
  WHERE a.person_attribute_type_id = 9 AND a.voided = 0 AND a.value IS NOT NULL AND rtrim(a.value) <> '')
GROUP BY ALL"""), ("last", """
SELECT location_uuid, patient_uuid, max(data_cv) AS last_result FROM vls WHERE data_cv < DATE '2022-04-01'
GROUP BY ALL""")], """
SELECT i.location_uuid, i.patientid, i.full_name, i.data_inicio_tarv, l.last_result, coalesce(ph.phones, []) AS phones
FROM idx i LEFT JOIN last l ON l.location_uuid = i.location_uuid AND l.patient_uuid = i.uuid
LEFT JOIN ph ON ph.location_uuid = i.location_uuid AND ph.patient_uuid = i.uuid
WHERE i.activo_33_dia = 'ACTIVO EM TARV' AND date_diff('day', i.data_inicio_tarv, DATE '2022-04-01') >= 180
  AND i.dead = 0 AND i.programa_tarv IS NULL AND (l.last_result IS NULL OR l.last_result < DATE '2022-04-01' - INTERVAL 365 DAY)""")


RETENTION_SERIES_SQL = with_ctes([("home", HOME), ("start", START.format(as_of="9999-12-31")), ("ev", """
SELECT e.site, e.patient_id, e.encounter_datetime, o.value_datetime
FROM encounter e JOIN home h ON h.site = e.site AND h.location_id = e.location_id
JOIN obs o ON o.site = e.site AND o.encounter_id = e.encounter_id
WHERE e.voided = 0 AND o.voided = 0 AND e.encounter_type IN (6, 9, 18) AND o.concept_id IN (1410, 5096)
  AND o.value_datetime IS NOT NULL
  AND EXISTS (SELECT 1 FROM person p WHERE p.site = e.site AND p.person_id = e.patient_id AND p.patient_voided = 0)"""),
    ("months", """SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2021-01-01', DATE '2022-04-01', INTERVAL 1 MONTH) t(d)"""),
    ("coh", "SELECT m.d, s.site, s.patient_id FROM months m JOIN start s ON s.start_ts <= CAST(m.d AS TIMESTAMP)"),
    ("nx", """SELECT c.d, c.site, c.patient_id, max(e.value_datetime) AS nxt FROM coh c JOIN ev e
  ON e.site = c.site AND e.patient_id = c.patient_id AND e.encounter_datetime <= CAST(c.d AS TIMESTAMP) GROUP BY ALL""")],
    """
SELECT c.site, c.d AS as_of, count(*) AS cohort,
       count(*) FILTER (WHERE date_diff('day', CAST(nx.nxt AS DATE), c.d) <= 28) AS active
FROM coh c LEFT JOIN nx ON nx.d = c.d AND nx.site = c.site AND nx.patient_id = c.patient_id
GROUP BY c.site, c.d""")


def _index_diff_sql(old: str = "2022-03-01", new: str = DEFAULT_AS_OF) -> str:
    from carebridge.plans.patient_index import PATIENT_COLUMNS
    from carebridge.plans.sql_parts import PATIENT_COLUMNS_SQL, patient_index_select
    old_idx = (patient_index_select(old).replace("FROM start s", "FROM start_o s")
               .replace("JOIN appt a", "JOIN appt_o a").replace("JOIN exits x", "JOIN exits_o x"))
    ctes = index_ctes(new) + [
        ("start_o", START.format(as_of=old)), ("appt_o", APPOINTMENT.format(as_of=old, grace=28)),
        ("exits_o", EXIT.format(as_of=old)), ("idx_o", old_idx),
        ("n", f"SELECT {PATIENT_COLUMNS_SQL} FROM idx"), ("o", f"SELECT {PATIENT_COLUMNS_SQL} FROM idx_o"),
    ]
    values = [c for c in PATIENT_COLUMNS if c not in ("location_uuid", "patientid")]
    flags = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in values)
    changed = f"list_sort(list_filter([{flags}], lambda x: x IS NOT NULL))"
    return with_ctes(ctes, f"""
SELECT coalesce(n.location_uuid, o.location_uuid) AS location_uuid, coalesce(n.patientid, o.patientid) AS patientid,
       CASE WHEN o.patientid IS NULL THEN 'added' WHEN n.patientid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.patientid IS NULL OR n.patientid IS NULL THEN CAST([] AS VARCHAR[]) ELSE {changed} END
         AS changed_columns
FROM n FULL OUTER JOIN o ON n.location_uuid = o.location_uuid AND n.patientid = o.patientid
WHERE o.patientid IS NULL OR n.patientid IS NULL OR len({changed}) > 0""")


PATIENT_INDEX_DIFF_SQL = _index_diff_sql()
