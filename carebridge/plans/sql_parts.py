"""Shared pieces of the DuckDB expected-result SQL that the test suite runs next to each Spark job.

The expected-result SQL states, independently of the Spark code, what a job returns; tests run both over the same
tables and compare the results. The pieces here are reused by several statements.
"""

from __future__ import annotations

AS_OF = "2022-04-01"


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """A statement with the given common table expressions."""
    head = "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes)
    stripped = final.lstrip()
    if stripped[:5].upper() == "WITH ":
        return head + ",\n" + stripped[5:]
    return head + "\n" + final


def repaired(col: str) -> str:
    """DuckDB expression: ``col`` repaired when its Latin-1 bytes are valid UTF-8 (else unchanged)."""
    hexed = (f"list_aggregate(list_transform(string_split({col}, ''), lambda ch: printf('%02X', unicode(ch))), "
             f"'string_agg', '')")
    candidate = (f"({col} IS NOT NULL AND NOT regexp_matches({col}, '[^\\x{{00}}-\\x{{FF}}]') "
                 f"AND regexp_matches({col}, '[\\x{{80}}-\\x{{FF}}]'))")
    return f"(CASE WHEN {candidate} THEN coalesce(try(decode(unhex({hexed}))), {col}) ELSE {col} END)"


def misdecoded(col: str) -> str:
    """DuckDB condition: ``col`` is UTF-8 text read as Latin-1."""
    hexed = (f"list_aggregate(list_transform(string_split({col}, ''), lambda ch: printf('%02X', unicode(ch))), "
             f"'string_agg', '')")
    return (f"({col} IS NOT NULL AND NOT regexp_matches({col}, '[^\\x{{00}}-\\x{{FF}}]') "
            f"AND regexp_matches({col}, '[\\x{{80}}-\\x{{FF}}]') AND try(decode(unhex({hexed}))) IS NOT NULL)")


# Each site's home location (lowest matching location id).
HOME = """
SELECT site, location_id, name, description, uuid FROM (
  SELECT l.site, l.location_id, l.name, l.description, l.uuid,
         row_number() OVER (PARTITION BY l.site ORDER BY l.location_id) AS rn
  FROM (SELECT DISTINCT site, location_id, name, description, uuid FROM clinic_location) l
  WHERE EXISTS (SELECT 1 FROM global_property g
                WHERE g.site = l.site AND g.property = 'default_location' AND g.property_value IS NOT NULL
                  AND lower(rtrim(g.property_value)) = lower(rtrim(l.name)))
) WHERE rn = 1
"""

# Start-date evidence per patient: four signals, then the earliest and the lowest signal reaching it.
START = f"""
WITH sig AS (
  SELECT e.site, e.patient_id, 1 AS src, e.encounter_datetime AS ts
  FROM encounter e JOIN home h ON h.site = e.site AND h.location_id = e.location_id
  JOIN obs o ON o.site = e.site AND o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND o.voided = 0 AND e.encounter_type IN (6, 9, 18) AND o.concept_id = 1255
    AND o.value_coded = 1256 AND e.encounter_datetime <= TIMESTAMP '{{as_of}}'
  UNION ALL
  SELECT e.site, e.patient_id, 2, o.value_datetime
  FROM encounter e JOIN home h ON h.site = e.site AND h.location_id = e.location_id
  JOIN obs o ON o.site = e.site AND o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND o.voided = 0 AND e.encounter_type IN (6, 9, 18, 53) AND o.concept_id = 1190
    AND o.value_datetime IS NOT NULL AND o.value_datetime <= TIMESTAMP '{{as_of}}'
  UNION ALL
  SELECT pp.site, pp.patient_id, 3, pp.date_enrolled
  FROM patient_program pp JOIN home h ON h.site = pp.site AND h.location_id = pp.location_id
  WHERE pp.voided = 0 AND pp.program_id = 2 AND pp.date_enrolled <= TIMESTAMP '{{as_of}}'
  UNION ALL
  SELECT e.site, e.patient_id, 4, e.encounter_datetime
  FROM encounter e JOIN home h ON h.site = e.site AND h.location_id = e.location_id
  WHERE e.voided = 0 AND e.encounter_type = 18 AND e.encounter_datetime <= TIMESTAMP '{{as_of}}'
), live AS (
  SELECT s.* FROM sig s
  WHERE EXISTS (SELECT 1 FROM person p WHERE p.site = s.site AND p.person_id = s.patient_id AND p.patient_voided = 0)
), m AS (
  SELECT site, patient_id, min(ts) AS start_ts FROM live GROUP BY site, patient_id
)
SELECT m.site, m.patient_id, m.start_ts, CAST(min(l.src) AS INTEGER) AS start_source
FROM m JOIN live l ON l.site = m.site AND l.patient_id = m.patient_id AND l.ts = m.start_ts
GROUP BY m.site, m.patient_id, m.start_ts
"""

# Latest booked consultation or pickup date per patient, with days late and retention status.
APPOINTMENT = f"""
SELECT site, patient_id, next_ts,
       CAST(date_diff('day', CAST(next_ts AS DATE), DATE '{{as_of}}') AS INTEGER) AS days_late,
       CASE WHEN date_diff('day', CAST(next_ts AS DATE), DATE '{{as_of}}') <= {{grace}}
            THEN 'ACTIVO EM TARV' ELSE 'ABANDONO NAO NOTIFICADO' END AS status
FROM (
  SELECT e.site, e.patient_id, max(o.value_datetime) AS next_ts
  FROM encounter e JOIN home h ON h.site = e.site AND h.location_id = e.location_id
  JOIN obs o ON o.site = e.site AND o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND o.voided = 0 AND e.encounter_type IN (6, 9, 18) AND o.concept_id IN (1410, 5096)
    AND o.value_datetime IS NOT NULL AND e.encounter_datetime <= TIMESTAMP '{{as_of}}'
    AND EXISTS (SELECT 1 FROM person p WHERE p.site = e.site AND p.person_id = e.patient_id AND p.patient_voided = 0)
  GROUP BY e.site, e.patient_id
)
"""

EXIT_LABEL = ("CASE state WHEN 7 THEN 'TRANSFERIDO PARA' WHEN 8 THEN 'SUSPENSO' WHEN 9 THEN 'ABANDONO' "
              "WHEN 10 THEN 'OBITOU' END")

STATE_LABEL = ("CASE s.state WHEN 6 THEN 'ACTIVO NO PROGRAMA' WHEN 7 THEN 'TRANSFERIDO PARA' WHEN 8 THEN 'SUSPENSO' "
               "WHEN 9 THEN 'ABANDONO' WHEN 10 THEN 'OBITOU' WHEN 29 THEN 'TRANSFERIDO DE' END")

# Open exit state per patient in the therapy program at the home location.
EXIT = f"""
WITH st AS (
  SELECT site, patient_id, patient_program_id, location_id, program_id, voided AS pvoided, UNNEST(states) AS s
  FROM patient_program
), q AS (
  SELECT st.site, st.patient_id, st.patient_program_id, s.state AS state, s.start_date AS start_date,
         s.patient_state_id AS psid
  FROM st JOIN home h ON h.site = st.site AND h.location_id = st.location_id
  WHERE pvoided = 0 AND program_id = 2 AND s.voided = 0 AND s.state IN (7, 8, 9, 10) AND s.end_date IS NULL
    AND s.start_date <= DATE '{{as_of}}'
    AND EXISTS (SELECT 1 FROM person p WHERE p.site = st.site AND p.person_id = st.patient_id AND p.patient_voided = 0)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site, patient_id ORDER BY start_date DESC, psid DESC) AS rn FROM q
)
SELECT site, patient_id, state, {EXIT_LABEL} AS label, start_date, patient_program_id FROM r WHERE rn = 1
"""

# Recorded death per person, cause in Portuguese.
DEATH = """
WITH d AS (
  SELECT DISTINCT o.site, o.person_id, o.obs_id, o.obs_datetime, o.uuid, cn.name AS cause
  FROM obs o JOIN (SELECT DISTINCT site, concept_name_id, name FROM concept_name WHERE locale = 'pt') cn
    ON cn.site = o.site AND cn.concept_name_id = o.value_coded_name_id
  WHERE o.concept_id = 5002 AND o.voided = 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site, person_id ORDER BY obs_datetime, obs_id) AS rn,
         count(*) OVER (PARTITION BY site, person_id) AS records
  FROM d
)
SELECT site, person_id, cause, CAST(obs_datetime AS DATE) AS death_date, uuid AS obs_uuid, records FROM r WHERE rn = 1
"""

# First live name, address and identifier per person.
DEMOGRAPHICS = """
WITH n AS (
  SELECT * FROM (SELECT site, person_id, given_name, middle_name, family_name,
                        row_number() OVER (PARTITION BY site, person_id ORDER BY person_name_id) AS rn
                 FROM person_name WHERE voided = 0) WHERE rn = 1
), a AS (
  SELECT * FROM (SELECT site, person_id, county_district, address1, address2, address5, address6,
                        row_number() OVER (PARTITION BY site, person_id ORDER BY person_address_id) AS rn
                 FROM person_address WHERE voided = 0) WHERE rn = 1
), i AS (
  SELECT * FROM (SELECT site, patient_id AS person_id, identifier,
                        row_number() OVER (PARTITION BY site, patient_id ORDER BY patient_identifier_id) AS rn
                 FROM patient_identifier WHERE voided = 0) WHERE rn = 1
), k AS (
  SELECT site, person_id FROM n UNION SELECT site, person_id FROM a UNION SELECT site, person_id FROM i
)
SELECT k.site, k.person_id, n.given_name, n.middle_name, n.family_name, a.county_district, a.address1,
       a.address2, a.address5, a.address6, i.identifier
FROM k LEFT JOIN n ON n.site = k.site AND n.person_id = k.person_id
LEFT JOIN a ON a.site = k.site AND a.person_id = k.person_id
LEFT JOIN i ON i.site = k.site AND i.person_id = k.person_id
"""

# First live, non-blank type-9 phone per person.
PHONE = """
SELECT site, person_id, value AS telefone FROM (
  SELECT site, person_id, value, row_number() OVER (PARTITION BY site, person_id ORDER BY person_attribute_id) AS rn
  FROM person_attribute
  WHERE person_attribute_type_id = 9 AND voided = 0 AND value IS NOT NULL AND rtrim(value) <> ''
) WHERE rn = 1
"""


def patient_ctes(as_of: str = AS_OF, grace: int = 28, home: bool = True) -> list[tuple[str, str]]:
    """The pieces of the patient index (with the home CTE unless ``home`` is False)."""
    return ([("home", HOME)] if home else []) + [
        ("start", START.format(as_of=as_of)),
        ("appt", APPOINTMENT.format(as_of=as_of, grace=grace)),
        ("exits", EXIT.format(as_of=as_of)),
        ("death", DEATH),
        ("demo", DEMOGRAPHICS),
        ("phone", PHONE),
        ("pers", "SELECT DISTINCT site, person_id, uuid, gender, birthdate FROM person"),
    ]


def patient_index_select(as_of: str = AS_OF) -> str:
    """The index rows, selected from the ``patient_ctes``."""
    g, m, f = repaired("d.given_name"), repaired("d.middle_name"), repaired("d.family_name")
    return f"""
SELECT s.patient_id AS patientid, p.uuid, {g} AS given_name, {m} AS middle_name, {f} AS family_name,
       concat(coalesce({g}, ''), ' ', coalesce({m}, ''), ' ', coalesce({f}, '')) AS full_name,
       p.birthdate AS birth_date, p.gender,
       CAST(round(date_diff('day', p.birthdate, DATE '{as_of}') / 365) AS INTEGER) AS idade_actual,
       x.label AS programa_tarv, coalesce(a.status, 'ABANDONO NAO NOTIFICADO') AS activo_33_dia,
       CASE WHEN dd.cause IS NOT NULL THEN 1 ELSE 0 END AS dead, dd.death_date, dd.cause AS cause_of_death,
       d.identifier || ' ' AS identifier, {repaired("d.county_district")} AS distrito,
       {repaired("d.address5")} AS bairro, {repaired("d.address1")} AS ponto_referencia, '' AS consentimento,
       CAST(s.start_ts AS DATE) AS data_inicio_tarv, h.uuid AS location_uuid,
       {repaired("d.address2")} AS address2, {repaired("d.address6")} AS address6,
       {repaired("ph.telefone")} AS telefone
FROM start s JOIN pers p ON p.site = s.site AND p.person_id = s.patient_id
JOIN home h ON h.site = s.site
LEFT JOIN demo d ON d.site = s.site AND d.person_id = s.patient_id
LEFT JOIN appt a ON a.site = s.site AND a.patient_id = s.patient_id
LEFT JOIN exits x ON x.site = s.site AND x.patient_id = s.patient_id
LEFT JOIN death dd ON dd.site = s.site AND dd.person_id = s.patient_id
LEFT JOIN phone ph ON ph.site = s.site AND ph.person_id = s.patient_id
"""


PATIENT_COLUMNS_SQL = ("patientid, uuid, given_name, middle_name, family_name, full_name, birth_date, gender, "
                       "idade_actual, programa_tarv, activo_33_dia, dead, death_date, cause_of_death, identifier, "
                       "distrito, bairro, ponto_referencia, consentimento, data_inicio_tarv, location_uuid")


def patient_index_sql(as_of: str = AS_OF, grace: int = 28) -> str:
    """The patient index as a statement (the index columns only)."""
    return with_ctes(patient_ctes(as_of, grace) + [("idx", patient_index_select(as_of))],
                     f"SELECT {PATIENT_COLUMNS_SQL} FROM idx")


LIVE_PERSON = "SELECT DISTINCT site, person_id, uuid FROM person WHERE voided = 0"


def obs_fact_sql(concepts: str, types: str) -> str:
    """Observations of ``concepts`` in live home encounters of ``types`` of live persons (one row per obs)."""
    return f"""
SELECT DISTINCT o.site, o.obs_id, o.uuid, o.value_coded, o.value_datetime, o.value_numeric,
       e.encounter_datetime, e.form_id, e.patient_id, p.uuid AS patient_uuid, h.uuid AS location_uuid
FROM obs o JOIN encounter e ON e.site = o.site AND e.encounter_id = o.encounter_id
JOIN home h ON h.site = e.site AND h.location_id = e.location_id
JOIN ({LIVE_PERSON}) p ON p.site = e.site AND p.person_id = e.patient_id
WHERE o.voided = 0 AND e.voided = 0 AND o.concept_id IN ({concepts}) AND e.encounter_type IN ({types})
"""




VL_VALUE = """coalesce(
  CASE WHEN value_numeric IS NULL THEN NULL
       WHEN value_numeric = floor(value_numeric) AND abs(value_numeric) < 1e18
         THEN CAST(CAST(value_numeric AS HUGEINT) AS VARCHAR)
       ELSE rtrim(rtrim(CAST(CAST(value_numeric AS DECIMAL(38, 10)) AS VARCHAR), '0'), '.') END,
  CASE value_coded WHEN 1306 THEN 'Nivel baixo de detencao' WHEN 23814 THEN 'Indectetavel'
       WHEN 23905 THEN 'Menor que 10 copias/ml' WHEN 23906 THEN 'Menor que 20 copias/ml'
       WHEN 23907 THEN 'Menor que 40 copias/ml' WHEN 23908 THEN 'Menor que 400 copias/ml'
       WHEN 23904 THEN 'Menor que 839 copias/ml' ELSE '' END)"""


def fact_ctes(home: bool = True) -> list[tuple[str, str]]:
    """visits, pickups (with site, patient_id and encounter time) and vls, as in the fact extracts."""
    return ([("home", HOME)] if home else []) + [
        ("visit_f", obs_fact_sql("1410", "6, 9")),
        ("visits", """SELECT CAST(encounter_datetime AS DATE) AS date_visit, CAST(value_datetime AS DATE) AS next_scheduled,
       uuid, patient_uuid, location_uuid FROM visit_f"""),
        ("pickup_f", obs_fact_sql("5096", "18")),
        ("pickups", """SELECT CAST(encounter_datetime AS DATE) AS pickup_date, CAST(value_datetime AS DATE) AS next_scheduled,
       uuid, patient_uuid, location_uuid, site, patient_id, encounter_datetime FROM pickup_f"""),
        ("vl_f", obs_fact_sql("856, 1305", "6, 9, 13, 53")),
        ("vls", f"""SELECT f.uuid, {VL_VALUE} AS viral_load_value,
       CASE WHEN value_coded IS NULL THEN 'Numerico' ELSE 'Qualitativa' END AS viral_load_type,
       CAST(encounter_datetime AS DATE) AS data_cv, fm.name AS origem_result, location_uuid, patient_uuid
FROM vl_f f LEFT JOIN (SELECT DISTINCT site, form_id, name FROM encounter_form) fm
  ON fm.site = f.site AND fm.form_id = f.form_id"""),
    ]


def index_ctes(as_of: str = AS_OF) -> list[tuple[str, str]]:
    """home, the patient index pieces and ``idx`` (the index rows plus extract-only columns)."""
    return patient_ctes(as_of) + [("idx", patient_index_select(as_of))]
