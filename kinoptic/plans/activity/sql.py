"""What the activity jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from kinoptic.operators.alignment import AXES, CHANNELS

_CHANNELS = ", ".join(CHANNELS)
_SPLIT_TEMPLATE = """CASE WHEN {number} BETWEEN 1 AND 43 THEN 'train'
                 WHEN {number} BETWEEN 44 AND 55 THEN 'test' ELSE 'val' END"""
_CYCLIC_SPLIT = _SPLIT_TEMPLATE.format(number="(exp_id % 61 + 61) % 61")
_RECORDING_KEY = "exp_id, user_id"
_INTERVALS = "SELECT *, act_id - 1 AS label FROM activity_intervals"


def build_preparation_ctes(
    readings: str = "FROM sensor_samples",
    intervals: str = _INTERVALS,
    keys: str = _RECORDING_KEY,
) -> str:
    """Return a WITH clause that defines ``samples``, ``labelled`` and ``normalised``."""
    finite = ", ".join(
        f"CASE WHEN isfinite({axis}) THEN {axis} END AS {axis}" for axis in AXES
    )
    z_scores = ", ".join(
        f"""CASE WHEN min({name}) OVER w < max({name}) OVER w
            THEN ({name} - avg({name}) OVER w) / stddev_samp({name}) OVER w END AS {name}"""
        for name in CHANNELS
    )
    return f"""
    WITH readings AS (SELECT DISTINCT {keys}, sensor, pos, {finite} FROM ({readings})),
    intervals AS ({intervals}),
    samples AS (
        SELECT {keys}, pos, a.x AS acc_x, a.y AS acc_y, a.z AS acc_z,
               g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
        FROM (FROM readings WHERE sensor = 'acc') a
        FULL JOIN (FROM readings WHERE sensor = 'gyro') g USING ({keys}, pos)),
    labelled AS (
        SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY seg_ord, pos) - 1 AS seq,
               seg_ord, pos, label, {_CHANNELS}
        FROM samples JOIN intervals USING ({keys})
        WHERE start_pos <= pos AND pos < end_pos),
    normalised AS (
        SELECT {keys}, seq, pos, label, {z_scores}
        FROM labelled WINDOW w AS (PARTITION BY {keys}))"""


def _build_windows_query(
    source: str, shift: int = 125, keys: str = _RECORDING_KEY
) -> str:
    return f"""
    SELECT {keys}, win_id, arg_min(pos, seq) AS first_pos, arg_max(pos, seq) AS last_pos,
           list([{_CHANNELS}] ORDER BY seq) AS features, list(label ORDER BY seq) AS labels
    FROM (SELECT *, seq // {shift} - unnest(range(250 // {shift})) AS win_id FROM {source})
    GROUP BY {keys}, win_id HAVING count(*) = 250"""


def build_study_windows_query(readings: str, intervals: str) -> str:
    """Return the query for the windows of studies, given those for their parsed files."""
    keys = f"study, {_RECORDING_KEY}"
    return f"""{build_preparation_ctes(readings, f"FROM ({intervals}) WHERE well_formed", keys)}
    SELECT {keys}, win_id, {_SPLIT_TEMPLATE.format(number="exp_id")} AS split, features, labels
    FROM ({_build_windows_query("normalised", keys=keys)})"""


_PREPARATION_CTES = build_preparation_ctes()

SENSOR_COVERAGE = """
SELECT *, CASE WHEN n_acc + n_gyro = 0 THEN 'missing' WHEN n_acc = 0 THEN 'no_acc'
               WHEN n_gyro = 0 THEN 'no_gyro' WHEN n_acc <> n_gyro THEN 'unequal'
               ELSE 'ok' END AS status
FROM (
    SELECT exp_id, user_id, n_intervals,
           count(DISTINCT pos) FILTER (sensor = 'acc') AS n_acc,
           count(DISTINCT pos) FILTER (sensor = 'gyro') AS n_gyro
    FROM (SELECT exp_id, user_id, count(*) AS n_intervals FROM activity_intervals GROUP BY ALL)
    LEFT JOIN sensor_samples USING (exp_id, user_id)
    GROUP BY ALL)"""

ALIGNED_SAMPLES = f"{_PREPARATION_CTES} FROM samples"

PACKED_SAMPLES = f"{_PREPARATION_CTES} SELECT exp_id, user_id, pos, [{_CHANNELS}] AS features FROM samples"

RECORDING_SPLITS = f"{_PREPARATION_CTES} SELECT DISTINCT exp_id, user_id, {_CYCLIC_SPLIT} AS split FROM samples"

LABELLED_SAMPLES = f"{_PREPARATION_CTES} FROM labelled"

NORMALISED_SAMPLES = f"{_PREPARATION_CTES} FROM normalised"

ANNOTATED_SAMPLES = f"""{_PREPARATION_CTES}
SELECT s.exp_id, s.user_id, pos, coalesce(arg_max(label, seg_ord), -1) AS label,
       max(seg_ord) AS seg_ord
FROM samples s LEFT JOIN intervals i
    ON s.exp_id = i.exp_id AND s.user_id = i.user_id AND pos BETWEEN start_pos AND end_pos
GROUP BY ALL"""

INSPECTED_SAMPLES = f"""
SELECT * EXCLUDE (seg_ord)
FROM ({ALIGNED_SAMPLES}) JOIN ({ANNOTATED_SAMPLES}) USING (exp_id, user_id, pos)"""

INTERVAL_OFFSETS = f"""{_PREPARATION_CTES}
SELECT exp_id, user_id, seg_ord, label, count(*) AS n_samples, min(seq) AS first_seq
FROM labelled GROUP BY ALL"""

LABEL_RUNS = f"""
SELECT exp_id, user_id, min(pos) AS first_pos, max(pos) AS last_pos, label, count(*) AS n_samples
FROM (
    SELECT *, pos - row_number() OVER (PARTITION BY exp_id, user_id, label ORDER BY pos) AS island
    FROM ({ANNOTATED_SAMPLES}) WHERE label <> -1)
GROUP BY exp_id, user_id, label, island"""

SLIDING_WINDOWS = f"{_PREPARATION_CTES} {_build_windows_query('labelled')}"

TUMBLING_WINDOWS = f"{_PREPARATION_CTES} {_build_windows_query('labelled', shift=250)}"

SINGLE_ACTIVITY_WINDOWS = f"""{_PREPARATION_CTES}
SELECT seg_ord, win_id, exp_id, user_id, label, min(pos) AS first_pos,
       list([{_CHANNELS}] ORDER BY pos) AS features
FROM (SELECT *, (row_number() OVER (PARTITION BY seg_ord ORDER BY pos) - 1) // 250 AS win_id
      FROM labelled)
GROUP BY ALL HAVING count(*) = 250"""

SPLIT_PROFILE = f"""{_PREPARATION_CTES}
SELECT split, count(*) FILTER (seq = 0) AS n_recordings, count(DISTINCT user_id) AS n_users,
       count(seq) AS n_samples, count(*) FILTER (seq >= 249 AND seq % 125 = 124) AS n_windows,
       [{", ".join(f"count(*) FILTER (label = {label})" for label in range(12))}] AS class_counts
FROM (VALUES ('train'), ('val'), ('test')) splits(split)
LEFT JOIN (SELECT *, {_CYCLIC_SPLIT} AS split FROM labelled) USING (split)
GROUP BY split"""

TRAINING_WINDOWS = f"""{_PREPARATION_CTES}
SELECT exp_id, user_id, win_id, {_CYCLIC_SPLIT} AS split, features, labels
FROM ({_build_windows_query("normalised")})"""

SERVED_REQUESTS = f"""{_PREPARATION_CTES},
sets AS (
    SELECT seq, {_CYCLIC_SPLIT} AS set_name FROM labelled
    UNION ALL SELECT seq, 'show' FROM labelled WHERE exp_id = 50),
requests AS (
    SELECT *, unnest(['train', 'val', 'test', 'show']) AS set_name
    FROM (VALUES (1, 250, 125, false), (2, 250, 125, true), (3, 250, 250, false),
                 (4, 250, 125, true)) r(request_no, win_len, win_shift, reused))
SELECT request_no, set_name, win_len, win_shift, reused,
       count(*) FILTER (
           seq + 1 >= win_len AND (seq + 1 - win_len) % if(set_name = 'show', win_len, win_shift) = 0
       ) AS n_windows
FROM requests LEFT JOIN sets USING (set_name)
GROUP BY ALL"""

_IS_EARLY = "uploaded_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'"
REFRESHED_RECORDINGS = f"""
SELECT exp_id, user_id, action, coalesce(windows_before, 0) AS windows_before,
       coalesce(windows_after, 0) AS windows_after, coalesce(abs_sum, 0) AS abs_sum
FROM (
    SELECT exp_id, user_id, CASE WHEN bool_and({_IS_EARLY}) THEN 'kept'
                                 WHEN bool_or({_IS_EARLY}) THEN 'replaced' ELSE 'added' END AS action
    FROM sensor_samples WHERE sensor IN ('acc', 'gyro') GROUP BY ALL)
LEFT JOIN (
    {build_preparation_ctes(f"FROM sensor_samples WHERE {_IS_EARLY}")}
    SELECT exp_id, user_id, count(*) AS windows_before FROM ({_build_windows_query("labelled")}) GROUP BY ALL
) USING (exp_id, user_id)
LEFT JOIN (
    SELECT exp_id, user_id, count(*) AS windows_after,
           sum(list_sum([abs(v) FOR v IN flatten(features)])) AS abs_sum
    FROM ({TRAINING_WINDOWS}) GROUP BY ALL
) USING (exp_id, user_id)"""

WINDOW_SHAPES = """
SELECT DISTINCT run_id, rec_id, win_id,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 250 THEN 'feature_length'
            WHEN len([step FOR step IN features IF len(step) = 6]) < 250 THEN 'channel_count'
            WHEN len(labels) IS DISTINCT FROM 250 THEN 'label_length' ELSE 'ok' END AS status,
       len(features)::INT AS n_steps, len(labels)::INT AS n_labels
FROM scored_windows"""
