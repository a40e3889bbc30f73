"""DuckDB reference queries that the tests compare with the final output of the streaming jobs."""

from kinoptic.plans.activity.sql import ALIGNED_SAMPLES, LABELLED_SAMPLES
from kinoptic.plans.files.sql import SENSOR_LINES

INGESTED_FILES = f"""
SELECT study, exp_id, user_id, sensor, count(*) AS n_lines, max(pos) AS last_pos,
       count(*) FILTER (x + y + z IS NULL) AS n_incomplete,
       coalesce(sum(list_sum([abs(x), abs(y), abs(z)])), 0) AS abs_sum
FROM ({SENSOR_LINES}) GROUP BY ALL"""

PAIRED_SAMPLES = f"""
FROM ({ALIGNED_SAMPLES}) JOIN (
    SELECT exp_id, user_id, pos, max(uploaded_at)::TIMESTAMP AS ready_at
    FROM sensor_samples WHERE sensor IN ('acc', 'gyro')
    GROUP BY ALL HAVING count(DISTINCT sensor) = 2
) USING (exp_id, user_id, pos)"""

COMPLETE_WINDOWS = f"""
SELECT exp_id, user_id, win_id,
       list([acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z] ORDER BY pos) AS features,
       max(ready_at) AS ready_at
FROM (SELECT *, pos // 125 - unnest([0, 1]) AS win_id FROM ({PAIRED_SAMPLES}) WHERE pos >= 0)
GROUP BY ALL HAVING count(*) = 250"""

CHANNEL_STATISTICS = f"""
SELECT exp_id, user_id, channel, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS deviation
FROM ({LABELLED_SAMPLES}) UNPIVOT (value FOR channel IN (acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z))
GROUP BY ALL"""
