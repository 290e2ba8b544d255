"""Data-quality and monitoring jobs over the raw extracts: profiles, orphans, implausible dates, late entries,
shared identifiers, contradictory program histories, stalled sites and unloadable sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.dates import cutoff_ts, date_lit
from carebridge.functions.text import normalise_identifier, phone_digits
from carebridge.operators import cohort
from carebridge.operators.registry import home_keys, known_sites
from carebridge.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES
from carebridge.plans.sql_parts import HOME, START, with_ctes
from carebridge.sources.store import tables

DEFAULT_AS_OF = "2022-04-01"


def source_profile(spark: SparkSession, store) -> DataFrame:
    """Per table, site and column: distinct rows, NULLs and blank strings.

    Each row is first reduced to its key and one NULL flag and one blank flag per column; the distinct rows are
    then counted on that narrow projection, so the shuffle carries a few bytes per row instead of its text (rows
    equal in site and key are copies of each other). One aggregation per table.
    """
    src = tables(spark, store)
    out = None
    for name in SOURCE_TABLES:
        schema = SOURCE_SCHEMAS[name]
        key = SOURCE_KEYS[name]
        cols = [f for f in schema.fields if f.name != "site"]
        flags = []
        for f in cols:
            c = F.col(f.name)
            flags.append(c.isNull().cast("tinyint").alias(f"n_{f.name}"))
            blank = (F.trim(c) == "") if isinstance(f.dataType, StringType) else F.lit(False)
            flags.append(F.coalesce(blank, F.lit(False)).cast("tinyint").alias(f"b_{f.name}"))
        narrow = src[name].select("site", F.col(key).alias("_key"), F.xxhash64(*[F.col(f.name) for f in cols])
                                  .alias("_row"), *flags).distinct()
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in cols:
            aggs.append(F.sum(f"n_{f.name}").alias(f"n_{f.name}"))
            aggs.append(F.sum(f"b_{f.name}").alias(f"b_{f.name}"))
        per_site = narrow.groupBy("site").agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                     F.col(f"b_{f.name}").alias("blanks")) for f in cols]))
        long = per_site.select(F.lit(name).alias("table_name"), "site", "rows", stack.alias("c")).select(
            "table_name", "site", "c.column_name", "rows",
            F.col("c.nulls").cast("long").alias("nulls"), F.col("c.blanks").cast("long").alias("blanks"))
        out = long if out is None else out.unionByName(long)
    return out


def late_entries(spark: SparkSession, store, min_days: int = 30) -> DataFrame:
    """Live encounters keyed in more than ``min_days`` days after they happened."""
    enc = tables(spark, store)["encounter"].where(F.col("voided") == 0).select(
        "site", "encounter_id", "patient_id", "encounter_type", "encounter_datetime", "date_created").distinct()
    late = F.col("date_created") > F.col("encounter_datetime") + F.make_dt_interval(F.lit(min_days))
    return enc.where(late).withColumn(
        "lag_days", F.expr("timestampdiff(DAY, encounter_datetime, date_created)").cast("int"))


# (child table, reference column, child row id, parent table, parent id column)
ORPHAN_RELATIONS = [
    ("obs", "encounter_id", "obs_id", "encounter", "encounter_id"),
    ("obs", "person_id", "obs_id", "person", "person_id"),
    ("encounter", "patient_id", "encounter_id", "person", "person_id"),
    ("patient_program", "patient_id", "patient_program_id", "person", "person_id"),
    ("person_name", "person_id", "person_name_id", "person", "person_id"),
    ("person_address", "person_id", "person_address_id", "person", "person_id"),
    ("patient_identifier", "patient_id", "patient_identifier_id", "person", "person_id"),
    ("person_attribute", "person_id", "person_attribute_id", "person", "person_id"),
]


def orphan_rows(spark: SparkSession, store) -> DataFrame:
    """Per relation and site: distinct child rows with a reference, and those whose parent is missing."""
    src = tables(spark, store)
    out = None
    for child, ref, child_id, parent, parent_id in ORPHAN_RELATIONS:
        kids = (src[child].where(F.col(ref).isNotNull())
                .select("site", F.col(child_id).alias("cid"), F.col(ref).alias("ref")).distinct())
        parents = src[parent].select("site", F.col(parent_id).alias("ref")).distinct().withColumn("found", F.lit(1))
        j = kids.join(parents, ["site", "ref"], "left")
        agg = j.groupBy("site").agg(F.count(F.lit(1)).alias("children"),
                                    F.count(F.when(F.col("found").isNull(), 1)).cast("long").alias("orphans"))
        agg = agg.select(F.lit(f"{child}.{ref}").alias("relation"), "site", "children", "orphans")
        out = agg if out is None else out.unionByName(agg)
    return out


def implausible_dates(spark: SparkSession, store, low="2000-01-01", high="2023-04-01") -> DataFrame:
    """Per table, column and site: checked values and those outside the plausible range, with the extremes."""
    src = tables(spark, store)
    lo_ts, hi_ts = cutoff_ts(low), cutoff_ts(high)
    checks = [
        ("encounter", "encounter_datetime"), ("obs", "obs_datetime"), ("obs", "value_datetime"),
        ("patient_program", "date_enrolled"), ("patient_program", "date_completed"),
    ]
    parts = []
    for table, column in checks:
        key = SOURCE_KEYS[table]
        df = (src[table].where((F.col("voided") == 0) & F.col(column).isNotNull())
              .select("site", key, F.col(column).alias("v")).distinct())
        bad = (F.col("v") < lo_ts) | (F.col("v") >= hi_ts)
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "site",
                               "v", bad.alias("bad")))
    person = (src["person"].where((F.col("voided") == 0) & F.col("birthdate").isNotNull())
              .select("site", "person_id", "birthdate", "date_created").distinct())
    bad = (F.col("birthdate") < date_lit("1900-01-02")) | (F.col("birthdate").cast("timestamp_ntz") > F.col("date_created"))
    parts.append(person.select(F.lit("person").alias("table_name"), F.lit("birthdate").alias("column_name"),
                               "site", F.col("birthdate").cast("timestamp_ntz").alias("v"), bad.alias("bad")))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.groupBy("table_name", "column_name", "site").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("bad"), 1)).cast("long").alias("implausible"),
        F.min(F.when(F.col("bad"), F.col("v"))).alias("earliest"),
        F.max(F.when(F.col("bad"), F.col("v"))).alias("latest"))


def shared_identifiers(spark: SparkSession, store) -> DataFrame:
    """Normalised live identifiers held by two or more patients of the same site."""
    ids = (tables(spark, store)["patient_identifier"].where(F.col("voided") == 0)
           .select("site", normalise_identifier(F.col("identifier")).alias("identifier"), "patient_id")
           .where(F.col("identifier").isNotNull()).distinct())
    g = ids.groupBy("site", "identifier").agg(F.count(F.lit(1)).alias("patients"),
                                              F.array_sort(F.collect_list("patient_id")).alias("patient_ids"))
    return g.where(F.col("patients") >= 2)


def phone_directory(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Clean contact numbers per person (digits only, 7 to 15 of them) with the attribute types carrying them."""
    src = tables(spark, store)
    types = [book.other_phone_attribute_type, book.phone_attribute_type]
    attrs = (src["person_attribute"]
             .where(F.col("person_attribute_type_id").isin(types) & (F.col("voided") == 0))
             .select("site", "person_id", "person_attribute_id", "person_attribute_type_id",
                     phone_digits(F.col("value")).alias("number"))
             .where(F.length("number").between(7, 15))
             .distinct())
    live = src["person"].where(F.col("voided") == 0).select("site", "person_id")
    attrs = attrs.join(live, ["site", "person_id"], "left_semi")
    return attrs.groupBy("site", "person_id", "number").agg(
        F.array_sort(F.collect_set("person_attribute_type_id")).alias("types"),
        F.count_distinct("person_attribute_id").alias("attributes"))


def program_state_conflicts(spark: SparkSession, store) -> DataFrame:
    """Enrolments whose state history contradicts itself: several open states, overlapping states, a missing
    start or an end before the start. States live in one array per enrolment, so every check is a
    higher-order function over that array, within the row."""
    prog = tables(spark, store)["patient_program"].where(F.col("voided") == 0)
    live = F.array_distinct(F.filter("states", lambda s: s["voided"] == 0))

    def nonempty(s):
        return s["start_date"].isNotNull() & (s["end_date"].isNull() | (s["end_date"] > s["start_date"]))

    def overlaps(a, b):
        return (nonempty(a) & nonempty(b)
                & (b["end_date"].isNull() | (a["start_date"] < b["end_date"]))
                & (a["end_date"].isNull() | (b["start_date"] < a["end_date"])))

    with_live = prog.select("site", "patient_program_id", "patient_id", live.alias("st"))
    issues = F.array(
        F.struct(F.lit("several_open").alias("issue"),
                 F.size(F.filter("st", lambda s: s["end_date"].isNull())).alias("n"), F.lit(2).alias("min_n")),
        F.struct(F.lit("overlap").alias("issue"),
                 F.size(F.filter("st", lambda a: F.exists("st", lambda b: (a != b) & overlaps(a, b)))).alias("n"),
                 F.lit(1).alias("min_n")),
        F.struct(F.lit("missing_start").alias("issue"),
                 F.size(F.filter("st", lambda s: s["start_date"].isNull())).alias("n"), F.lit(1).alias("min_n")),
        F.struct(F.lit("end_before_start").alias("issue"),
                 F.size(F.filter("st", lambda s: s["end_date"] < s["start_date"])).alias("n"),
                 F.lit(1).alias("min_n")),
    )
    flat = with_live.select("site", "patient_program_id", "patient_id", F.explode(issues).alias("i"))
    return (flat.where(F.col("i.n") >= F.col("i.min_n"))
            .select("site", "patient_program_id", F.col("i.issue").alias("issue"), "patient_id",
                    F.col("i.n").cast("long").alias("states")))


def site_freshness(spark: SparkSession, store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per site: latest encounter and obs entry times and latest live encounter up to ``as_of``, and days stale."""
    src = tables(spark, store)
    cut = cutoff_ts(as_of)
    enc = src["encounter"].select(
        "site", F.when(F.col("date_created") <= cut, F.col("date_created")).alias("ec"),
        F.lit(None).cast("timestamp_ntz").alias("oc"),
        F.when((F.col("voided") == 0) & (F.col("encounter_datetime") <= cut), F.col("encounter_datetime")).alias("ed"))
    obs = src["obs"].select(
        "site", F.lit(None).cast("timestamp_ntz").alias("ec"),
        F.when(F.col("date_created") <= cut, F.col("date_created")).alias("oc"),
        F.lit(None).cast("timestamp_ntz").alias("ed"))
    g = enc.unionByName(obs).groupBy("site").agg(
        F.max("ec").alias("last_encounter_entry"), F.max("oc").alias("last_obs_entry"),
        F.max("ed").alias("last_encounter"))
    latest = F.greatest("last_encounter_entry", "last_obs_entry")
    return g.withColumn("days_stale", F.datediff(date_lit(as_of), F.to_date(latest)))


def site_error_log(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Sites a refresh cannot load: no home location, or a home location but no therapy patients."""
    src = tables(spark, store)
    sites = known_sites(src)
    home = home_keys(src, book).select("site")
    with_patients = cohort.art_start_date(src, as_of, book).select("site").distinct()
    no_home = sites.join(home, "site", "left_anti").select("site", F.lit("no default location").alias("reason"))
    no_pat = (sites.join(home, "site", "left_semi").join(with_patients, "site", "left_anti")
              .select("site", F.lit("no patients").alias("reason")))
    return no_home.unionByName(no_pat)


def busiest_patients(spark: SparkSession, store, share: float = 0.01) -> DataFrame:
    """Patient records holding more than ``share`` of all live encounters (such as test patients).

    Counts are exact: the per-patient count is an aggregation with map-side combining, and the total is a
    scalar subquery, so no row is gathered on the driver."""
    enc = (tables(spark, store)["encounter"].where(F.col("voided") == 0)
           .select("site", "patient_id", "encounter_id").distinct())
    per = enc.groupBy("site", "patient_id").agg(F.count(F.lit(1)).alias("approx_encounters"))
    total = per.agg(F.sum("approx_encounters")).scalar()
    return per.where(F.col("approx_encounters") > F.lit(share) * total)


def approx_monthly_patients(spark: SparkSession, store, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per site and month (HyperLogLog++, relative error ``rsd``)."""
    enc = tables(spark, store)["encounter"].where(F.col("voided") == 0)
    return enc.groupBy("site", F.trunc(F.to_date("encounter_datetime"), "month").alias("month")).agg(
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))


# Expected-result SQL (DuckDB) at the default parameters, used by the tests.
LATE_ENTRIES_SQL = """
SELECT DISTINCT site, encounter_id, patient_id, encounter_type, encounter_datetime, date_created,
       CAST(floor(epoch(date_created - encounter_datetime) / 86400) AS INTEGER) AS lag_days
FROM encounter WHERE voided = 0 AND date_created > encounter_datetime + INTERVAL 30 DAY"""

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}.{ref}' AS relation, k.site, count(*) AS children,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.site = k.site AND p.{pid} = k.ref)) AS orphans
FROM (SELECT DISTINCT site, {cid} AS cid, {ref} AS ref FROM {child} WHERE {ref} IS NOT NULL) k GROUP BY k.site"""
                                       for child, ref, cid, parent, pid in ORPHAN_RELATIONS)

_DATE_CHECKS = [("encounter", "encounter_datetime", "encounter_id"), ("obs", "obs_datetime", "obs_id"),
                ("obs", "value_datetime", "obs_id"), ("patient_program", "date_enrolled", "patient_program_id"),
                ("patient_program", "date_completed", "patient_program_id")]
IMPLAUSIBLE_DATES_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, site, {k} AS k, {c} AS v, "
    f"({c} < TIMESTAMP '2000-01-01' OR {c} >= TIMESTAMP '2023-04-01') AS bad FROM {t} WHERE voided = 0 AND {c} IS NOT NULL"
    for t, c, k in _DATE_CHECKS) + """
UNION ALL
SELECT DISTINCT 'person', 'birthdate', site, person_id, CAST(birthdate AS TIMESTAMP),
       (birthdate < DATE '1900-01-02' OR CAST(birthdate AS TIMESTAMP) > date_created)
FROM person WHERE voided = 0 AND birthdate IS NOT NULL)
SELECT table_name, column_name, site, count(*) AS checked, count(*) FILTER (WHERE bad) AS implausible,
       min(v) FILTER (WHERE bad) AS earliest, max(v) FILTER (WHERE bad) AS latest
FROM v GROUP BY ALL"""

SHARED_IDENTIFIERS_SQL = """
WITH i AS (SELECT DISTINCT site, replace(trim(identifier), '-', '/') AS identifier, patient_id
           FROM patient_identifier WHERE voided = 0 AND replace(trim(identifier), '-', '/') <> '')
SELECT site, identifier, count(*) AS patients, list_sort(list(patient_id)) AS patient_ids
FROM i GROUP BY site, identifier HAVING count(*) >= 2"""

PHONE_DIRECTORY_SQL = """
WITH a AS (
  SELECT DISTINCT a.site, a.person_id, a.person_attribute_id, a.person_attribute_type_id,
         regexp_replace(a.value, '[^0-9]', '', 'g') AS number
  FROM person_attribute a
  WHERE a.person_attribute_type_id IN (8, 9) AND a.voided = 0
    AND EXISTS (SELECT 1 FROM person p WHERE p.site = a.site AND p.person_id = a.person_id AND p.voided = 0))
SELECT site, person_id, number, list_sort(list(DISTINCT person_attribute_type_id)) AS types,
       count(DISTINCT person_attribute_id) AS attributes
FROM a WHERE length(number) BETWEEN 7 AND 15 GROUP BY ALL"""

PROGRAM_STATE_CONFLICTS_SQL = """
WITH s AS (
  SELECT DISTINCT pp.site, pp.patient_program_id, pp.patient_id, st.s AS s
  FROM patient_program pp, UNNEST(pp.states) AS st(s) WHERE pp.voided = 0 AND st.s.voided = 0
), ne AS (
  SELECT *, s.start_date IS NOT NULL AND (s.end_date IS NULL OR s.end_date > s.start_date) AS nonempty FROM s
), ov AS (
  SELECT a.site, a.patient_program_id, a.patient_id, count(DISTINCT a.s) AS n
  FROM ne a JOIN ne b ON a.site = b.site AND a.patient_program_id = b.patient_program_id AND a.s <> b.s
  WHERE a.nonempty AND b.nonempty AND (b.s.end_date IS NULL OR a.s.start_date < b.s.end_date)
    AND (a.s.end_date IS NULL OR b.s.start_date < a.s.end_date)
  GROUP BY ALL
)
SELECT site, patient_program_id, 'several_open' AS issue, patient_id, count(*) AS states
FROM s WHERE s.end_date IS NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT site, patient_program_id, 'overlap', patient_id, n FROM ov
UNION ALL SELECT site, patient_program_id, 'missing_start', patient_id, count(*) FROM s WHERE s.start_date IS NULL GROUP BY ALL
UNION ALL SELECT site, patient_program_id, 'end_before_start', patient_id, count(*) FROM s
  WHERE s.end_date < s.start_date GROUP BY ALL"""

SITE_FRESHNESS_SQL = """
WITH e AS (SELECT site, max(date_created) FILTER (WHERE date_created <= TIMESTAMP '2022-04-01') AS ec,
                  max(encounter_datetime) FILTER (WHERE voided = 0 AND encounter_datetime <= TIMESTAMP '2022-04-01') AS ed
           FROM encounter GROUP BY site),
o AS (SELECT site, max(date_created) FILTER (WHERE date_created <= TIMESTAMP '2022-04-01') AS oc FROM obs GROUP BY site),
s AS (SELECT site FROM e UNION SELECT site FROM o)
SELECT s.site, e.ec AS last_encounter_entry, o.oc AS last_obs_entry, e.ed AS last_encounter,
       CAST(date_diff('day', CAST(greatest(e.ec, o.oc) AS DATE), DATE '2022-04-01') AS INTEGER) AS days_stale
FROM s LEFT JOIN e ON e.site = s.site LEFT JOIN o ON o.site = s.site"""

SITE_ERROR_LOG_SQL = with_ctes([("home", HOME), ("start", START.format(as_of="2022-04-01"))], """
SELECT site, 'no default location' AS reason FROM (SELECT site FROM clinic_location UNION SELECT site FROM global_property) s
WHERE site NOT IN (SELECT site FROM home)
UNION ALL
SELECT site, 'no patients' FROM home WHERE site NOT IN (SELECT site FROM start)""")

BUSIEST_PATIENTS_SQL = """
WITH c AS (SELECT site, patient_id, count(DISTINCT encounter_id) AS approx_encounters FROM encounter WHERE voided = 0
           GROUP BY ALL)
SELECT * FROM c WHERE approx_encounters > 0.01 * (SELECT sum(approx_encounters) FROM c)"""


def _profile_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        for f in SOURCE_SCHEMAS[name].fields:
            if f.name == "site":
                continue
            blank = (f"count(*) FILTER (WHERE trim({f.name}) = '')" if isinstance(f.dataType, StringType)
                     else "CAST(0 AS BIGINT)")
            parts.append(f"SELECT '{name}' AS table_name, site, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, {blank} AS blanks "
                         f"FROM (SELECT DISTINCT * FROM {name}) GROUP BY site")
    return "\nUNION ALL\n".join(parts)


SOURCE_PROFILE_SQL = _profile_sql()
