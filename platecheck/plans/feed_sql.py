"""Reference SQL (DuckDB dialect) for the feed jobs of ``cleaning_jobs``,
``build_jobs`` and ``quality_jobs``.

Each constant restates one job's result independently of the Spark code,
over a view ``inspection_feed``.  The cleaning rules are spelled out once as
SQL expression templates and expanded into the constants below.
"""

from __future__ import annotations

# Same white-space set as platecheck.functions.text.WHITESPACE_CLASS (RE2 syntax).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"


def stripped_sql(x: str) -> str:
    return f"regexp_replace({x}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


def squished_sql(x: str) -> str:
    return f"nullif(regexp_replace({stripped_sql(x)}, '{_WS}+', ' ', 'g'), '')"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({stripped_sql(x)}, '{_DEC}') THEN TRY_CAST({stripped_sql(x)} AS DOUBLE) END)"


def _ts(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({stripped_sql(x)}, '{_ISO}') THEN TRY_CAST({stripped_sql(x)} AS TIMESTAMP) END)"


_LAT_OK = f"({_num('latitude')} BETWEEN 40.4 AND 41.0 AND {_num('longitude')} BETWEEN -74.3 AND -73.6)"
_SEP = "strpos(inspection_type, ' / ')"
_PROGRAM = f"nullif({stripped_sql(f'CASE WHEN {_SEP} > 0 THEN left(inspection_type, {_SEP} - 1) ELSE inspection_type END')}, '')"
_TYPE = f"nullif({stripped_sql(f'CASE WHEN {_SEP} > 0 THEN substr(inspection_type, {_SEP} + 3) END')}, '')"
_PHONE_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
_FLAG = (
    f"(CASE WHEN {stripped_sql('critical_flag')} IN ('Critical', 'Not Critical', 'Not Applicable') "
    f"THEN {stripped_sql('critical_flag')} END)"
)


def _geo(c: str) -> str:
    g = f"regexp_replace({stripped_sql(c)}, '\\.0\\z', '')"
    return f"(CASE WHEN {g} NOT IN ('', '0') THEN {g} END) AS {c}"


LATEST_PULL_CTE = """
pull AS (
    SELECT * FROM inspection_feed WHERE load_date = (SELECT max(load_date) FROM inspection_feed)
)"""

# Every cleaning rule except the backfill, over a relation named ``src``.
CLEAN_VALUES_SELECT = f"""
SELECT _row_id, _loaded_at, load_date,
    CASE WHEN regexp_full_match({stripped_sql('camis')}, '[0-9]+') THEN {stripped_sql('camis')} END AS camis,
    upper({squished_sql('dba')}) AS dba,
    CASE WHEN {stripped_sql('boro')} IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island')
         THEN {stripped_sql('boro')} END AS boro,
    upper({squished_sql('building')}) AS building,
    upper({squished_sql('street')}) AS street,
    CASE WHEN regexp_full_match({stripped_sql('zipcode')}, '[0-9]{{5}}') THEN {stripped_sql('zipcode')} END AS zipcode,
    CASE WHEN length({_PHONE_DIGITS}) = 10
         THEN substr({_PHONE_DIGITS}, 1, 3) || '-' || substr({_PHONE_DIGITS}, 4, 3) || '-' || substr({_PHONE_DIGITS}, 7, 4)
    END AS phone,
    {squished_sql('cuisine_description')} AS cuisine_description,
    CASE WHEN NOT coalesce({_ts('inspection_date')} = TIMESTAMP '1900-01-01 00:00:00', false)
         THEN {_ts('inspection_date')} END AS inspection_date,
    coalesce({_ts('inspection_date')} = TIMESTAMP '1900-01-01 00:00:00', false) AS is_uninspected,
    {_PROGRAM} AS inspection_program,
    {_TYPE} AS inspection_type,
    {squished_sql('action')} AS action,
    coalesce(contains(lower({squished_sql('action')}), 'closed by dohmh'), false) AS is_closed,
    CASE WHEN {_num('score')} >= 0 THEN {_num('score')} END AS score,
    CASE WHEN upper({stripped_sql('grade')}) IN ('A', 'B', 'C', 'N', 'P', 'Z') THEN upper({stripped_sql('grade')}) END AS grade,
    {_ts('grade_date')} AS grade_date,
    {_ts('record_date')} AS record_date,
    {squished_sql('violation_code')} AS violation_code,
    {squished_sql('violation_description')} AS violation_description,
    {_FLAG} AS critical_flag,
    CASE WHEN {_FLAG} = 'Critical' THEN true WHEN {_FLAG} = 'Not Critical' THEN false END AS is_critical,
    CASE WHEN {_LAT_OK} THEN {_num('latitude')} END AS latitude,
    CASE WHEN {_LAT_OK} THEN {_num('longitude')} END AS longitude,
    {_geo('community_board')}, {_geo('council_district')}, {_geo('census_tract')},
    {_geo('bin')}, {_geo('bbl')}, {_geo('nta')}
FROM src"""

_RAW_COLS = (
    "camis, dba, boro, building, street, zipcode, phone, cuisine_description, inspection_date, action, "
    "violation_code, violation_description, critical_flag, score, grade, grade_date, record_date, "
    "inspection_type, latitude, longitude, community_board, council_district, census_tract, bin, bbl, nta, "
    "_loaded_at, load_date"
)

DEDUP_CTE = f"""
dedup AS (
    SELECT {_RAW_COLS}, min(_row_id) AS _row_id, count(*) AS copies FROM pull GROUP BY {_RAW_COLS}
)"""

BACKFILL_SELECT = """
SELECT v.* REPLACE (
    CASE WHEN v.dba IS NULL AND v.camis IS NOT NULL THEN f.first_dba ELSE v.dba END AS dba,
    CASE WHEN v.zipcode IS NULL AND v.camis IS NOT NULL THEN f.first_zip ELSE v.zipcode END AS zipcode)
FROM vals v LEFT JOIN (
    SELECT camis, arg_min(dba, _row_id) FILTER (WHERE dba IS NOT NULL) AS first_dba,
           arg_min(zipcode, _row_id) FILTER (WHERE zipcode IS NOT NULL) AS first_zip
    FROM vals WHERE camis IS NOT NULL GROUP BY camis
) f ON f.camis = v.camis"""

# Cleaned values of every raw row of the latest pull, copies included.
RAW_CLEANED_CTES = f"""WITH {LATEST_PULL_CTE},
src AS (SELECT * FROM pull),
vals AS ({CLEAN_VALUES_SELECT}),
cleaned AS ({BACKFILL_SELECT})"""

# Deduplicated, cleaned and routed rows of the latest pull.
ROUTED_CTES = f"""WITH {LATEST_PULL_CTE}, {DEDUP_CTE},
src AS (SELECT * FROM dedup),
vals AS ({CLEAN_VALUES_SELECT}),
cleaned AS ({BACKFILL_SELECT}),
routed AS (
    SELECT *, CASE
        WHEN camis IS NULL THEN 'invalid_camis'
        WHEN inspection_date IS NULL AND NOT is_uninspected THEN 'invalid_inspection_date'
        WHEN inspection_date > CAST(load_date AS TIMESTAMP) THEN 'future_inspection_date'
    END AS reject_reason
    FROM cleaned
),
kept AS (SELECT * FROM routed WHERE reject_reason IS NULL)"""


def _raw_select(cols: str) -> str:
    return f"{RAW_CLEANED_CTES}\nSELECT _row_id, {cols} FROM cleaned"


CLEAN_CAMIS_SQL = _raw_select("camis")
CLEAN_DBA_SQL = _raw_select("dba")
CLEAN_BORO_SQL = _raw_select("boro")
CLEAN_ADDRESS_SQL = _raw_select("building, street")
CLEAN_ZIPCODE_SQL = _raw_select("zipcode")
CLEAN_COORDINATES_SQL = _raw_select("latitude, longitude")
CLEAN_GEOGRAPHY_CODES_SQL = _raw_select("council_district, community_board, census_tract, bin, bbl, nta")
CLEAN_PHONE_SQL = _raw_select("phone")
CLEAN_CUISINE_SQL = _raw_select("cuisine_description")
PARSE_INSPECTION_DATE_SQL = _raw_select("inspection_date, is_uninspected")
SPLIT_INSPECTION_TYPE_SQL = _raw_select("inspection_program, inspection_type")
CLEAN_ACTION_SQL = _raw_select("action, is_closed")
CLEAN_SCORE_SQL = _raw_select("score")
CLEAN_GRADE_SQL = _raw_select("grade")
PARSE_GRADE_RECORD_DATES_SQL = _raw_select("grade_date, record_date")
CLEAN_VIOLATION_SQL = _raw_select("violation_code, violation_description")
CLEAN_CRITICAL_FLAG_SQL = _raw_select("critical_flag, is_critical")

DEDUP_EXACT_ROWS_SQL = f"WITH {LATEST_PULL_CTE}, {DEDUP_CTE}\nSELECT _row_id, CAST(copies AS BIGINT) AS copies FROM dedup"

ROUTE_QUARANTINE_SQL = f"{ROUTED_CTES}\nSELECT _row_id, reject_reason FROM routed"

REJECT_REASON_COUNTS_SQL = f"""{ROUTED_CTES}
SELECT reject_reason, CAST(count(*) AS BIGINT) AS rows FROM routed
WHERE reject_reason IS NOT NULL GROUP BY reject_reason ORDER BY rows DESC, reject_reason"""

BUILD_DIM_RESTAURANT_SQL = f"""{ROUTED_CTES}
SELECT camis, dba, boro, building, street, zipcode, phone, cuisine_description,
       CAST(latitude AS DECIMAL(9, 6)) AS latitude, CAST(longitude AS DECIMAL(9, 6)) AS longitude
FROM (
    SELECT *, row_number() OVER (PARTITION BY camis
        ORDER BY CAST(inspection_date AS DATE) DESC NULLS LAST, _row_id DESC) AS rn
    FROM kept
) WHERE rn = 1"""

BUILD_FCT_INSPECTION_SQL = f"""{ROUTED_CTES},
firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY camis, CAST(inspection_date AS DATE), inspection_program, inspection_type
        ORDER BY _row_id) AS rn
    FROM kept
)
SELECT CAST(row_number() OVER (ORDER BY _row_id) AS BIGINT) AS inspection_id, camis,
       CAST(inspection_date AS DATE) AS inspection_date, inspection_program, inspection_type, action,
       CAST(score AS DECIMAL(5, 1)) AS score, grade, CAST(grade_date AS DATE) AS grade_date,
       is_closed, is_uninspected
FROM firsts WHERE rn = 1"""

BUILD_FCT_VIOLATION_SQL = f"""{ROUTED_CTES}
SELECT CAST(row_number() OVER (ORDER BY _row_id) AS BIGINT) AS violation_id, _row_id AS source_row_id, camis,
       CAST(inspection_date AS DATE) AS inspection_date, inspection_program, inspection_type,
       violation_code, violation_description, critical_flag, is_critical
FROM kept WHERE violation_code IS NOT NULL"""

RECONCILE_ROW_COUNTS_SQL = f"""{ROUTED_CTES},
r AS (SELECT count(*) AS raw_rows FROM pull),
g AS (SELECT count(*) AS groups, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS quarantined,
             count(*) FILTER (WHERE reject_reason IS NULL) AS kept FROM routed)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(raw_rows - groups AS BIGINT) AS duplicates,
       CAST(quarantined AS BIGINT) AS quarantined, CAST(kept AS BIGINT) AS kept,
       kept + quarantined + raw_rows - groups = raw_rows AS ok
FROM r, g"""

VIOLATION_COMPLETENESS_SQL = f"""{ROUTED_CTES}
SELECT CAST(count(*) FILTER (WHERE violation_code IS NULL AND violation_description IS NULL) AS BIGINT) AS no_violation,
       CAST(count(*) FILTER (WHERE violation_code IS NOT NULL AND violation_description IS NULL) AS BIGINT) AS code_only,
       CAST(count(*) FILTER (WHERE violation_code IS NULL AND violation_description IS NOT NULL) AS BIGINT)
           AS description_only
FROM cleaned"""

STRICT_CAMIS_CHECK_SQL = f"""WITH {LATEST_PULL_CTE},
c AS (
    SELECT count(*) AS rows, count(*) FILTER (WHERE camis IS NULL) AS null_ids,
           count(*) FILTER (WHERE regexp_full_match({stripped_sql('camis')}, '[0-9]+')) AS digit_ids
    FROM pull
)
SELECT CAST(rows AS BIGINT) AS rows, CAST(null_ids AS BIGINT) AS null_ids, CAST(digit_ids AS BIGINT) AS digit_ids,
       CAST(rows - null_ids - digit_ids AS BIGINT) AS other_ids, digit_ids = rows AS ok
FROM c"""

RUN_SUMMARY_SQL = f"""{ROUTED_CTES},
insp AS (
    SELECT DISTINCT ON (camis, CAST(inspection_date AS DATE), inspection_program, inspection_type) *
    FROM kept ORDER BY camis, CAST(inspection_date AS DATE), inspection_program, inspection_type, _row_id
)
SELECT 'raw_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM pull
UNION ALL SELECT 'null_raw_camis', CAST(count(*) FILTER (WHERE camis IS NULL) AS BIGINT) FROM pull
UNION ALL SELECT 'invalid_camis', CAST(count(*) FILTER (WHERE camis IS NULL) AS BIGINT) FROM cleaned
UNION ALL SELECT 'null_inspection_dates',
    CAST(count(*) FILTER (WHERE inspection_date IS NULL AND NOT is_uninspected) AS BIGINT) FROM cleaned
UNION ALL SELECT 'uninspected_inspections', CAST(count(*) FILTER (WHERE is_uninspected) AS BIGINT) FROM insp
UNION ALL SELECT 'dim_restaurant_rows', CAST(count(DISTINCT camis) AS BIGINT) FROM kept
UNION ALL SELECT 'fct_inspection_rows', CAST(count(*) AS BIGINT) FROM insp
UNION ALL SELECT 'fct_violation_rows', CAST(count(*) FILTER (WHERE violation_code IS NOT NULL) AS BIGINT) FROM kept
UNION ALL SELECT 'quarantine_rows', CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) FROM routed"""

UNPARSEABLE_DATE_SAMPLES_SQL = f"""WITH {LATEST_PULL_CTE}, {DEDUP_CTE},
long_form AS (
    SELECT 'grade_date' AS column_name, grade_date AS raw_value FROM dedup
    UNION ALL SELECT 'record_date', record_date FROM dedup
),
failing AS (
    SELECT column_name, raw_value, count(*) AS occurrences FROM long_form
    WHERE raw_value IS NOT NULL AND {_ts('raw_value')} IS NULL
    GROUP BY column_name, raw_value
)
SELECT column_name, raw_value, CAST(occurrences AS BIGINT) AS occurrences FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, raw_value) AS rn FROM failing
) WHERE rn <= 5"""

_STRING_COLS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    "inspection_program", "inspection_type", "action", "grade", "violation_code", "violation_description",
    "critical_flag", "community_board", "council_district", "census_tract", "bin", "bbl", "nta", "load_date",
]
_BLANK_ANY = " OR ".join(f"coalesce(regexp_full_match({c}, '{_WS}*'), false)" for c in _STRING_COLS)
_QUALITY_CHECKS = [
    ("camis_not_null", "camis IS NULL"),
    ("camis_digits", "NOT coalesce(regexp_full_match(camis, '[0-9]+'), false)"),
    ("zipcode_five_digits", "zipcode IS NOT NULL AND NOT regexp_full_match(zipcode, '[0-9]{5}')"),
    ("phone_formatted", "phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{3}-[0-9]{3}-[0-9]{4}')"),
    ("grade_valid", "grade IS NOT NULL AND grade NOT IN ('A', 'B', 'C', 'N', 'P', 'Z')"),
    ("boro_valid", "boro IS NOT NULL AND boro NOT IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island')"),
    ("score_non_negative", "coalesce(score < 0, false)"),
    ("critical_flag_valid",
     "critical_flag IS NOT NULL AND critical_flag NOT IN ('Critical', 'Not Critical', 'Not Applicable')"),
    ("no_1900_dates", "coalesce(year(inspection_date) = 1900, false)"),
    ("no_future_dates", "coalesce(inspection_date > CAST(load_date AS TIMESTAMP), false)"),
    ("latitude_in_range", "coalesce(NOT (latitude BETWEEN 40.4 AND 41.0), false)"),
    ("longitude_in_range", "coalesce(NOT (longitude BETWEEN -74.3 AND -73.6), false)"),
    ("no_blank_strings", _BLANK_ANY),
]

QUALITY_REPORT_SQL = f"""{ROUTED_CTES},
checks AS (
    {" UNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS failures FROM cleaned"
        for name, pred in _QUALITY_CHECKS)}
    UNION ALL
    SELECT 'no_exact_duplicates', CAST((SELECT count(*) FROM cleaned)
        - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_row_id) FROM cleaned)) AS BIGINT)
)
SELECT check_name, failures, failures = 0 AS passed FROM checks"""

_PROFILED = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description", "inspection_date",
    "is_uninspected", "inspection_program", "inspection_type", "action", "is_closed", "score", "grade",
    "grade_date", "record_date", "violation_code", "violation_description", "critical_flag", "is_critical",
    "latitude", "longitude", "community_board", "council_district", "census_tract", "bin", "bbl", "nta",
    "_loaded_at", "load_date",
]

NULL_PROFILE_SQL = f"""{ROUTED_CTES},
counts AS (
    {" UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS n FROM cleaned"
        for c in _PROFILED)}
)
SELECT column_name, CAST((2000 * nulls + n) // (2 * n) AS DOUBLE) / 10 AS null_pct
FROM counts ORDER BY null_pct DESC, column_name"""


def _pull_cte(load_date_sql: str) -> str:
    return f"""
pull AS (
    SELECT * FROM inspection_feed WHERE load_date = {load_date_sql}
)"""


def _routed_ctes(load_date_sql: str) -> str:
    return ROUTED_CTES.replace(LATEST_PULL_CTE, _pull_cte(load_date_sql), 1)


_TABLE_COUNTS = """
SELECT 'dim_restaurant' AS table_name, CAST(count(DISTINCT camis) AS BIGINT) AS row_count FROM kept
UNION ALL SELECT 'fct_inspection', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT camis, CAST(inspection_date AS DATE), inspection_program, inspection_type FROM kept)
UNION ALL SELECT 'fct_violation', CAST(count(*) FILTER (WHERE violation_code IS NOT NULL) AS BIGINT) FROM kept
UNION ALL SELECT 'quarantine', CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) FROM routed"""

DAILY_WAREHOUSE_REFRESH_SQL = f"{ROUTED_CTES}{_TABLE_COUNTS}"

REPLAY_SNAPSHOT_SQL = _routed_ctes("'2026-08-31'") + _TABLE_COUNTS

_DIM_ATTRS = ["dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description", "latitude", "longitude"]

COMPARE_BUILD_TO_PUBLISHED_SQL = f"""{ROUTED_CTES},
new_dim AS (
    SELECT camis, dba, boro, building, street, zipcode, phone, cuisine_description,
           CAST(latitude AS DECIMAL(9, 6)) AS latitude, CAST(longitude AS DECIMAL(9, 6)) AS longitude
    FROM (
        SELECT *, row_number() OVER (PARTITION BY camis
            ORDER BY CAST(inspection_date AS DATE) DESC NULLS LAST, _row_id DESC) AS rn
        FROM kept
    ) WHERE rn = 1
), j AS (
    SELECT coalesce(n.camis, o.camis) AS camis, n.camis AS n_camis, o.camis AS o_camis,
           list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _DIM_ATTRS)}],
                       lambda x: x IS NOT NULL) AS diff
    FROM new_dim n FULL OUTER JOIN published_restaurant o ON n.camis = o.camis
)
SELECT camis,
       CASE WHEN o_camis IS NULL THEN 'added' WHEN n_camis IS NULL THEN 'dropped'
            WHEN len(diff) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN o_camis IS NOT NULL AND n_camis IS NOT NULL THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j"""

UPSERT_PUBLISHED_INSPECTIONS_SQL = f"""{ROUTED_CTES},
firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY camis, CAST(inspection_date AS DATE), inspection_program, inspection_type
        ORDER BY _row_id) AS rn
    FROM kept
), new AS (
    SELECT row_number() OVER (ORDER BY _row_id) AS inspection_id, camis,
           CAST(inspection_date AS DATE) AS inspection_date, inspection_program, inspection_type, action,
           CAST(score AS DECIMAL(5, 1)) AS score, grade, CAST(grade_date AS DATE) AS grade_date,
           is_closed, is_uninspected
    FROM firsts WHERE rn = 1
), top AS (SELECT coalesce(max(inspection_id), 0) AS max_old FROM published_inspection)
SELECT CAST(CASE WHEN n.camis IS NOT NULL AND o.inspection_id IS NOT NULL THEN o.inspection_id
                 WHEN n.camis IS NOT NULL THEN top.max_old + n.inspection_id
                 ELSE o.inspection_id END AS BIGINT) AS inspection_id,
       CASE WHEN n.camis IS NOT NULL THEN n.camis ELSE o.camis END AS camis,
       CASE WHEN n.camis IS NOT NULL THEN n.inspection_date ELSE o.inspection_date END AS inspection_date,
       CASE WHEN n.camis IS NOT NULL THEN n.inspection_program ELSE o.inspection_program END AS inspection_program,
       CASE WHEN n.camis IS NOT NULL THEN n.inspection_type ELSE o.inspection_type END AS inspection_type,
       CASE WHEN n.camis IS NOT NULL THEN n.action ELSE o.action END AS action,
       CASE WHEN n.camis IS NOT NULL THEN n.score ELSE o.score END AS score,
       CASE WHEN n.camis IS NOT NULL THEN n.grade ELSE o.grade END AS grade,
       CASE WHEN n.camis IS NOT NULL THEN n.grade_date ELSE o.grade_date END AS grade_date,
       CASE WHEN n.camis IS NOT NULL THEN n.is_closed ELSE o.is_closed END AS is_closed,
       CASE WHEN n.camis IS NOT NULL THEN n.is_uninspected ELSE o.is_uninspected END AS is_uninspected,
       CASE WHEN n.camis IS NOT NULL THEN 'new' ELSE 'old' END AS source
FROM new n
FULL OUTER JOIN published_inspection o
  ON n.camis IS NOT DISTINCT FROM o.camis AND n.inspection_date IS NOT DISTINCT FROM o.inspection_date
 AND n.inspection_program IS NOT DISTINCT FROM o.inspection_program
 AND n.inspection_type IS NOT DISTINCT FROM o.inspection_type
CROSS JOIN top"""

_TS_JSON = "strftime({0}, '%Y-%m-%dT%H:%M:%S.%g')"
_JSON_FIELDS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    ("inspection_date", _TS_JSON.format("inspection_date")), "is_uninspected", "inspection_program",
    "inspection_type", "action", "is_closed", "score", "grade",
    ("grade_date", _TS_JSON.format("grade_date")), ("record_date", _TS_JSON.format("record_date")),
    "violation_code", "violation_description", "critical_flag", "is_critical", "latitude", "longitude",
    "community_board", "council_district", "census_tract", "bin", "bbl", "nta",
    ("_loaded_at", "strftime(timezone('UTC', _loaded_at), '%Y-%m-%dT%H:%M:%S.%gZ')"), "load_date", "reject_reason",
]
_JSON_STRUCT = ", ".join(f"{f} := {f}" if isinstance(f, str) else f"{f[0]} := {f[1]}" for f in _JSON_FIELDS)

QUARANTINE_RECORDS_SQL = f"""{ROUTED_CTES}
SELECT CAST(row_number() OVER (ORDER BY _row_id) AS BIGINT) AS quarantine_id, _row_id AS source_row_id, camis, dba,
       CASE WHEN inspection_date = date_trunc('day', inspection_date) THEN strftime(inspection_date, '%Y-%m-%d')
            ELSE strftime(inspection_date, '%Y-%m-%d %H:%M:%S') END AS inspection_date,
       reject_reason,
       CAST(to_json(struct_pack({_JSON_STRUCT})) AS VARCHAR) AS raw_record
FROM routed WHERE reject_reason IS NOT NULL"""

STREAMING_PULL_MONITOR_SQL = f"""WITH src AS (SELECT * FROM inspection_feed),
vals AS ({CLEAN_VALUES_SELECT})
SELECT load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE camis IS NULL) AS BIGINT) AS invalid_camis,
       CAST(count(*) FILTER (WHERE inspection_date IS NULL AND NOT is_uninspected) AS BIGINT) AS bad_dates,
       CAST(count(DISTINCT camis) AS BIGINT) AS restaurants,
       timezone('UTC', min(_loaded_at)) AS loaded_at
FROM vals GROUP BY load_date"""

PULL_GRADES_BY_BOROUGH_SQL = f"""{ROUTED_CTES},
insp AS (
    SELECT DISTINCT ON (camis, CAST(inspection_date AS DATE), inspection_program, inspection_type) camis, grade
    FROM kept ORDER BY camis, CAST(inspection_date AS DATE), inspection_program, inspection_type, _row_id
), dim AS (
    SELECT camis, boro FROM (
        SELECT camis, boro, row_number() OVER (PARTITION BY camis
            ORDER BY CAST(inspection_date AS DATE) DESC NULLS LAST, _row_id DESC) AS rn
        FROM kept
    ) WHERE rn = 1
), per_boro AS (
    SELECT d.boro, CAST(count(*) FILTER (WHERE i.grade = 'A') AS BIGINT) AS grade_a,
           CAST(count(*) FILTER (WHERE i.grade = 'B') AS BIGINT) AS grade_b,
           CAST(count(*) FILTER (WHERE i.grade = 'C') AS BIGINT) AS grade_c
    FROM insp i JOIN dim d ON d.camis = i.camis
    WHERE i.grade IN ('A', 'B', 'C') AND d.boro IS NOT NULL
    GROUP BY d.boro
)
SELECT boro, grade_a, grade_b, grade_c, grade_a + grade_b + grade_c AS graded_inspections,
       CAST((2000 * grade_a + (grade_a + grade_b + grade_c)) // (2 * (grade_a + grade_b + grade_c)) AS DOUBLE) / 10
           AS pct_a
FROM per_boro ORDER BY boro DESC"""
