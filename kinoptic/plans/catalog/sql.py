"""What the catalog jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from kinoptic.plans.fundus.sql import fraction_to_count_sql

DATASET_SPLITS = f"""
SELECT image_id, dataset,
       CASE WHEN split = 'validation' THEN 'val'
            WHEN dataset = 'glyphs' AND split = 'train' AND place > {fraction_to_count_sql("n", 900000)} THEN 'val'
            ELSE split END AS split,
       label, octet_length(pixels) AS n_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY image_id) AS place,
             count(*) OVER (PARTITION BY dataset, split) AS n
      FROM catalog_images)
WHERE dataset IN ('eye_survey', 'eye_mobile') AND split IN ('train', 'validation', 'test')
   OR dataset = 'glyphs' AND split IN ('train', 'test')"""

FIRST_EXAMPLES = """
WITH train AS (FROM catalog_images WHERE split = 'train')
SELECT dataset, image_id, label, height, width, channels,
       (SELECT count(*) FROM train t WHERE t.dataset = f.dataset
        AND (t.height, t.width, t.channels) <> (f.height, f.width, f.channels)) AS n_other_shapes
FROM (FROM train QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY image_id) = 1) f"""

APPENDED_TRAINING_SETS = """
SELECT row_number() OVER (
           ORDER BY list_position(['central', 'eye_survey', 'eye_mobile'], source), source_id
       ) - 1 AS position, *
FROM (SELECT 'central' AS source, row_ord AS source_id, grade FROM fundus_grades WHERE folder = 'train'
      UNION ALL
      SELECT dataset, image_id, label FROM catalog_images
      WHERE split = 'train' AND dataset IN ('eye_survey', 'eye_mobile'))"""

HEATMAPS = """
WITH cells AS (
    SELECT *, avg(CASE WHEN activation > 0 AND gradient > 0 THEN gradient ELSE 0 END)
              OVER (PARTITION BY image_id, channel) AS weight
    FROM (SELECT DISTINCT * FROM activation_cells)),
places AS (
    SELECT image_id, y, x, greatest(0, 1 + sum(weight * activation ORDER BY channel)) AS cam,
           bool_and(isfinite(activation) AND isfinite(gradient)) AS finite
    FROM cells GROUP BY ALL)
SELECT image_id, y, x,
       CASE WHEN bool_and(finite) OVER w AND min(cam) OVER w < max(cam) OVER w
            THEN (cam - min(cam) OVER w) / (max(cam) OVER w - min(cam) OVER w) END AS heat
FROM places WINDOW w AS (PARTITION BY image_id)"""
