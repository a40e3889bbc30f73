"""What the photo list jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from kinoptic.plans.files.sql import MANIFEST_ROWS


def fraction_to_count_sql(size: str, millionths: int) -> str:
    """Return the expression for ``size * millionths / 1000000``, with halves going to even."""
    product = f"({size} * {millionths})"
    return f"(({product} + 499999 + {product} // 1000000 % 2) // 1000000)"


def _build_split_query(rows: str, source: str) -> str:
    return f"""
    SELECT *, CASE WHEN folder = 'test' THEN 'test'
                   WHEN place > n - {fraction_to_count_sql("n", 142857)} THEN 'val' ELSE 'train' END AS split,
           (grade > 1)::INT AS label, octet_length(content) AS n_bytes, sha256(content) AS sha256,
           content IS NOT NULL AND grade BETWEEN 0 AND 4 AS is_example
    FROM (SELECT *, row_number() OVER (PARTITION BY {source}, folder ORDER BY row_ord) AS place,
                 count(*) OVER (PARTITION BY {source}, folder) AS n
          FROM {rows} WHERE folder IN ('train', 'test'))
    LEFT JOIN raw_files ON path = {source} || '/images/' || folder || '/' || image_name || '.jpg'"""


_CENTRAL_ROWS = _build_split_query("fundus_grades", "'central'")

BINARY_LABELS = "SELECT row_ord, grade, (grade > 1)::INT AS label FROM fundus_grades"

POSITIONAL_SPLITS = f"""
SELECT row_ord, position,
       CASE WHEN position >= n - {fraction_to_count_sql("n", 142857)} THEN 'val' ELSE 'train' END AS tail_split,
       CASE WHEN position < {fraction_to_count_sql("n", 200000)} THEN 'val' ELSE 'train' END AS head_split
FROM (SELECT row_ord, row_number() OVER (ORDER BY row_ord) - 1 AS position, count(*) OVER () AS n
      FROM fundus_grades WHERE folder = 'train')"""

FIRST_LIST_ROWS = """
SELECT *, count(*) OVER same AS n_rows FROM fundus_grades
WINDOW same AS (PARTITION BY folder, image_name, grade)
QUALIFY row_ord = min(row_ord) OVER same"""

CLASS_DISTRIBUTION = """
SELECT folder, scheme, label, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY folder, scheme) AS percent
FROM (SELECT folder, unnest(['grades', 'binary']) AS scheme, unnest([grade, (grade > 1)::INT]) AS label
      FROM fundus_grades WHERE grade IS NOT NULL)
GROUP BY folder, scheme, label"""

CLASS_LOG_RATIOS = """
SELECT folder, count(*) FILTER (grade <= 1) AS n_healthy, count(*) FILTER (grade > 1) AS n_referable,
       ln(nullif(n_healthy, 0) / nullif(n_referable, 0)) AS log_ratio
FROM fundus_grades WHERE grade BETWEEN 0 AND 4 GROUP BY folder"""

UNMATCHED_PHOTOS = """
SELECT folder, image_name, CASE WHEN path IS NULL THEN 'missing_file' ELSE 'unlisted_file' END AS problem,
       count(row_ord) AS n_rows, min(row_ord) AS first_row_ord
FROM fundus_grades FULL JOIN (
    SELECT path, split_part(path, '/', 3) AS folder, split_part(path, '/', 4)[:-5] AS image_name
    FROM raw_files WHERE regexp_full_match(path, 'central/images/[^/]+/[^/]+[.]jpg')
) USING (folder, image_name)
WHERE path IS NULL OR row_ord IS NULL
GROUP BY ALL"""

ATTACHED_PHOTOS = """
SELECT row_ord, path, grade, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       CASE WHEN grade IS NULL THEN 'no_grade' WHEN grade NOT BETWEEN 0 AND 4 THEN 'grade_out_of_range'
            WHEN content IS NULL THEN 'missing_file' END AS problem
FROM (SELECT *, 'central/images/' || folder || '/' || image_name || '.jpg' AS path FROM fundus_grades)
LEFT JOIN raw_files USING (path)"""

_GRADE_COUNTS = ", ".join(
    f"count(*) FILTER (is_example AND grade = {grade})" for grade in range(5)
)
SPLIT_PROFILE = f"""
SELECT *, len([n FOR n IN class_counts IF n > 0])::INT AS n_classes,
       CASE WHEN split = 'train' THEN n_classes * list_max(class_counts) END AS resampled_size,
       ln(nullif(class_counts[1], 0) / nullif(class_counts[2], 0)) AS log_ratio
FROM (
    SELECT split, unnest(['grades', 'binary']) AS scheme, n_listed, n_examples,
           unnest([c, [c[1] + c[2], c[3] + c[4] + c[5]]]) AS class_counts
    FROM (SELECT split, count(row_ord) AS n_listed, count(*) FILTER (is_example) AS n_examples,
                 [{_GRADE_COUNTS}] AS c
          FROM (VALUES ('train'), ('val'), ('test')) splits(split)
          LEFT JOIN ({_CENTRAL_ROWS}) USING (split) GROUP BY split))"""

CENTRAL_EXAMPLES = f"""
SELECT row_ord, split, image_name, grade, label, n_bytes, sha256
FROM ({_CENTRAL_ROWS}) WHERE is_example"""

CLINIC_EXAMPLES = f"""
SELECT clinic, folder, row_ord, split, image_name, grade, label, n_bytes, sha256
FROM ({_build_split_query(f"({MANIFEST_ROWS})", "clinic")}) WHERE is_example"""
