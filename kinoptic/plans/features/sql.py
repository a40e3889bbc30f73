"""DuckDB reference queries that the tests compare against the batching jobs."""

BATCHES = """
SELECT split, batch_id, count(*)::INT AS n_examples,
       list(example_id ORDER BY example_id) AS example_ids, list(grade ORDER BY example_id) AS grades
FROM (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY example_id) - 1) // 32 AS batch_id
      FROM image_features)
GROUP BY ALL"""

INSPECTED_EXAMPLES = """
SELECT (grade > 1)::INT AS label,
       (row_number() OVER (PARTITION BY grade > 1 ORDER BY example_id))::INT AS nth, example_id, grade
FROM image_features WHERE split = 'test' AND grade BETWEEN 0 AND 4
QUALIFY nth = CASE label WHEN 0 THEN 3 ELSE 22 END"""
