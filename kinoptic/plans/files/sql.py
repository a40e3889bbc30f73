"""What the file scans compute, stated plainly in DuckDB SQL. The tests compare the two."""

from kinoptic.plans.activity.sql import build_study_windows_query


def _build_lines_query(path_pattern: str, text: str = "decode(content)") -> str:
    return rf"""
    SELECT path, split_part(path, '/', 1) AS top, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS place
    FROM (SELECT path, regexp_split_to_array({text}, '\r?\n') AS lines
          FROM raw_files WHERE regexp_full_match(path, '{path_pattern}'))"""


def _build_fields_query(path_pattern: str) -> str:
    return rf"""
    SELECT path, top AS study, row_number() OVER (PARTITION BY path ORDER BY place) - 1 AS line_no,
           regexp_extract_all(line, '[^ \t]+') AS fields
    FROM ({_build_lines_query(path_pattern)}) WHERE regexp_matches(line, '[^ \t]')"""


def _parse_decimal_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"""


_ID_PATTERN = r"(0\d|[1-9]\d{1,8})"
SENSOR_LINES = rf"""
SELECT study, regexp_extract(path, 'exp(\d+)_user\d+\.txt$', 1)::BIGINT AS exp_id,
       regexp_extract(path, '(\d+)\.txt$', 1)::BIGINT AS user_id,
       split_part(split_part(path, '/', 3), '_', 1) AS sensor, line_no AS pos,
       {_parse_decimal_sql("fields[1]")} AS x, {_parse_decimal_sql("fields[2]")} AS y, {_parse_decimal_sql("fields[3]")} AS z
FROM ({_build_fields_query(f"[^/]+/RawData/(acc|gyro)_exp{_ID_PATTERN}_user{_ID_PATTERN}[.]txt")})"""

INTERVAL_LINES = rf"""
SELECT study, line_no AS seg_ord, numbers IS NOT NULL AS well_formed, numbers[1] AS exp_id,
       numbers[2] AS user_id, (numbers[3] - 1)::INT AS label, numbers[4] AS start_pos,
       numbers[5] AS end_pos
FROM (
    SELECT *, CASE WHEN regexp_full_match(array_to_string(fields, ' '), '\d{{1,9}}( \d{{1,9}}){{4}}')
                   THEN try_cast(fields AS BIGINT[]) END AS numbers
    FROM ({_build_fields_query("[^/]+/RawData/labels[.]txt")}))"""

CLASS_NAMES = rf"""
SELECT study, line_no::INT AS label,
       CASE WHEN regexp_full_match(fields[1], '\d{{1,9}}') THEN fields[1]::INT END AS act_id,
       fields[2] AS act_name, (count(*) OVER (PARTITION BY study))::INT AS n_classes
FROM ({_build_fields_query("[^/]+/activity_labels[.]txt")})"""

NAMED_INTERVALS = f"""
SELECT study, seg_ord, label, act_name
FROM ({INTERVAL_LINES}) LEFT JOIN ({CLASS_NAMES}) USING (study, label) WHERE well_formed"""

SENSOR_FILE_ACCOUNTS = rf"""
WITH named AS (
    SELECT DISTINCT study, exp_id, user_id, unnest(['acc', 'gyro']) AS sensor, true AS is_named
    FROM ({INTERVAL_LINES}) WHERE well_formed),
present AS (
    SELECT split_part(path, '/', 1) AS study, regexp_extract(path, 'exp(\d+)_user\d+\.txt$', 1)::BIGINT AS exp_id,
           regexp_extract(path, '(\d+)\.txt$', 1)::BIGINT AS user_id,
           split_part(split_part(path, '/', 3), '_', 1) AS sensor, true AS is_present
    FROM raw_files WHERE regexp_full_match(path, '[^/]+/RawData/(acc|gyro)_exp{_ID_PATTERN}_user{_ID_PATTERN}[.]txt')),
figures AS (
    SELECT study, exp_id, user_id, sensor, count(*) AS n_lines,
           count(*) FILTER (x IS NULL OR y IS NULL OR z IS NULL) AS n_incomplete,
           sum(coalesce(abs(x), 0) + coalesce(abs(y), 0) + coalesce(abs(z), 0)) AS abs_sum
    FROM ({SENSOR_LINES}) GROUP BY ALL)
SELECT study, exp_id, user_id, sensor,
       CASE WHEN is_named AND is_present THEN 'loaded' WHEN is_named THEN 'missing' ELSE 'skipped' END AS status,
       CASE WHEN status = 'loaded' THEN coalesce(n_lines, 0) END AS n_lines,
       CASE WHEN status = 'loaded' THEN coalesce(n_incomplete, 0) END AS n_incomplete,
       CASE WHEN status = 'loaded' THEN coalesce(abs_sum, 0) END AS abs_sum
FROM named FULL JOIN present USING (study, exp_id, user_id, sensor)
LEFT JOIN figures USING (study, exp_id, user_id, sensor)"""

STUDY_WINDOWS = build_study_windows_query(SENSOR_LINES, INTERVAL_LINES)

_CONTENT_WITHOUT_BOM = r"regexp_replace(decode(content), '^\x{FEFF}', '')"
MANIFEST_ROWS = rf"""
WITH parsed AS (
    SELECT path, top AS clinic, row_number() OVER (PARTITION BY path ORDER BY place) - 2 AS row_ord,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM ({_build_lines_query("[^/]+/labels/(train|test)[.]csv", _CONTENT_WITHOUT_BOM)}) WHERE line <> ''),
headers AS (
    SELECT path, list_position(fields, 'Image name') AS name_at,
           list_position(fields, 'Retinopathy grade') AS grade_at
    FROM parsed WHERE row_ord = -1)
SELECT clinic, regexp_extract(path, '(train|test)\.csv$', 1) AS folder, row_ord,
       nullif(fields[name_at], '') AS image_name,
       CASE WHEN regexp_full_match(fields[grade_at], ' *[+-]?\d+ *')
            THEN try_cast(fields[grade_at] AS INT) END AS grade
FROM parsed JOIN headers USING (path) WHERE row_ord >= 0 AND name_at > 0 AND grade_at > 0"""

PHOTO_FILES = """
SELECT split_part(path, '/', 1) AS source, split_part(path, '/', 3) AS folder,
       split_part(path, '/', 4)[:-5] AS image_name, octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM raw_files WHERE regexp_full_match(path, '[^/]+/images/[^/]+/[^/]+[.]jpg')"""


def _build_id_offsets_query(owner: str, path_pattern: str) -> str:
    return f"""
    SELECT {owner}, row_number() OVER (ORDER BY {owner}) - 1 AS number, number * 6100000000 AS shift
    FROM (SELECT DISTINCT split_part(path, '/', 1) AS {owner}
          FROM raw_files WHERE regexp_full_match(path, '{path_pattern}'))"""


IMPORTED_RECORDINGS = f"""
SELECT study, exp_id + shift AS exp_id, user_id + shift AS user_id, count(*) AS n_readings
FROM ({SENSOR_LINES}) JOIN ({_build_id_offsets_query("study", "[^/]+/RawData/[^/]+")}) USING (study) GROUP BY ALL"""

IMPORTED_LIST = f"""
SELECT row_ord + shift + if(folder = 'test', 3050000000, 0) AS row_ord, folder,
       concat_ws('-', number, image_name) AS image_name, grade, clinic AS remark
FROM ({MANIFEST_ROWS}) JOIN ({_build_id_offsets_query("clinic", "[^/]+/labels/(train|test)[.]csv")}) USING (clinic)
WHERE image_name IS NOT NULL"""
