"""DuckDB reference queries that the tests compare against the evaluation jobs."""

_ALL_FINITE = (
    "len(scores) > 0 AND len([s FOR s IN scores IF isfinite(s)]) = len(scores)"
)
_ARGMAX = "list_position(scores, list_max(scores)) - 1"
_PREDICTION = f"""(CASE WHEN len(scores) = 1 THEN round_even(least(greatest(scores[1], 0), 4), 0)
                        ELSE {_ARGMAX} END)::INT"""

_VALID_OUTPUTS_CTE = f"""
WITH usable AS (
    SELECT run_id, split, task, model, label, scores, scores[-1] AS score, {_PREDICTION} AS prediction,
           CASE task WHEN 'binary' THEN 2 ELSE 5 END AS n_classes
    FROM (SELECT DISTINCT * FROM image_scores) JOIN train_runs USING (run_id)
    WHERE len(scores) = CASE task WHEN 'binary' THEN 2 WHEN 'grades' THEN 5 WHEN 'regression' THEN 1 END
      AND {_ALL_FINITE} AND label >= 0 AND label < n_classes),
classes AS (SELECT DISTINCT run_id, split, unnest(range(n_classes))::INT AS class FROM usable)"""

PREDICTED_LABELS = f"""
SELECT DISTINCT run_id, example_id, CASE WHEN {_ALL_FINITE} THEN {_PREDICTION} END AS prediction,
       CASE WHEN {_ALL_FINITE} AND len(scores) = 1 THEN least(greatest(floor(scores[1] + 0.5), 0), 4)::INT
            WHEN {_ALL_FINITE} THEN {_ARGMAX} END AS prediction_half_up
FROM image_scores"""

CONFUSION_COUNTS = f"{_VALID_OUTPUTS_CTE} SELECT run_id, split, label, prediction, count(*) AS n FROM usable GROUP BY ALL"

CONFUSION_MATRICES = f"""{_VALID_OUTPUTS_CTE}
SELECT run_id, split, label, prediction, coalesce(n, 0) AS n
FROM (SELECT run_id, split, class AS label FROM classes)
JOIN (SELECT run_id, split, class AS prediction FROM classes) USING (run_id, split)
LEFT JOIN ({CONFUSION_COUNTS}) USING (run_id, split, label, prediction)"""

CLASS_METRICS = f"""{_VALID_OUTPUTS_CTE}
SELECT run_id, split, class AS label, support, n_predicted,
       coalesce(hits / nullif(support, 0), 0) AS recall,
       coalesce(hits / nullif(n_predicted, 0), 0) AS precision,
       coalesce(2 * hits / nullif(support + n_predicted, 0), 0) AS f1
FROM (SELECT run_id, split, class, count(*) FILTER (label = class) AS support,
             count(*) FILTER (prediction = class) AS n_predicted,
             count(*) FILTER (label = class AND prediction = class) AS hits
      FROM classes JOIN usable USING (run_id, split) GROUP BY ALL)"""

BALANCED_ACCURACIES = f"""
SELECT run_id, split, sum(support)::BIGINT AS n, sum(recall * support) / sum(support) AS accuracy,
       avg(recall) AS balanced_accuracy
FROM ({CLASS_METRICS}) WHERE support > 0 GROUP BY ALL"""

ABSOLUTE_ERRORS = f"""{_VALID_OUTPUTS_CTE}
SELECT run_id, split, count(*) AS n, avg(abs(score - label)) AS mae
FROM usable WHERE task = 'regression' GROUP BY ALL"""

ROC_AREAS = f"""{_VALID_OUTPUTS_CTE}
SELECT run_id, split, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       coalesce((sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0), 0) AS auc
FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM usable WHERE task = 'binary'
      WINDOW w AS (PARTITION BY run_id, split ORDER BY score))
GROUP BY run_id, split"""

CROSS_ENTROPIES = f"""{_VALID_OUTPUTS_CTE}
SELECT run_id, split, count(*) AS n, CASE WHEN avg(loss) < 1e-9 THEN 0 ELSE avg(loss) END AS loss
FROM (SELECT *, list_max(scores) - scores[label + 1]
                + ln(list_sum([exp(s - list_max(scores)) FOR s IN scores])) AS loss
      FROM usable WHERE task <> 'regression')
GROUP BY ALL"""

IMAGE_RUN_REPORTS = f"""{_VALID_OUTPUTS_CTE}
SELECT run_id, split, task, n, accuracy,
       CASE task WHEN 'binary' THEN coalesce(sensitivity, 0) END AS sensitivity,
       CASE task WHEN 'binary' THEN coalesce(specificity, 0) END AS specificity, auc,
       CASE task WHEN 'binary' THEN coalesce(f1, 0) END AS f1,
       CASE task WHEN 'regression' THEN mae END AS mae
FROM (SELECT run_id, split, task, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
             avg(prediction) FILTER (label = 1) AS sensitivity,
             avg(1 - prediction) FILTER (label = 0) AS specificity,
             2 * sum(label * prediction) / nullif(sum(label + prediction), 0) AS f1,
             avg(abs(score - label)) AS mae
      FROM usable GROUP BY ALL)
LEFT JOIN ({ROC_AREAS}) USING (run_id, split)"""

LEADERBOARD = f"""{_VALID_OUTPUTS_CTE}
SELECT task, model, count(*) AS n_runs, avg(accuracy) AS mean_accuracy, max(accuracy) AS best_accuracy,
       first(run_id ORDER BY accuracy DESC, run_id) AS best_run_id,
       first(n ORDER BY accuracy DESC, run_id) AS best_n
FROM (SELECT task, model, run_id, count(*) AS n, count(*) FILTER (label = prediction) / count(*) AS accuracy
      FROM usable WHERE split = 'test' GROUP BY ALL)
GROUP BY task, model"""

_TIMESTEPS_CTE = f"""
WITH timesteps AS (
    SELECT *, 125 * win_id + t AS seq, {_ARGMAX} AS prediction, scores[label + 1] AS p_label
    FROM (SELECT run_id, rec_id, win_id, unnest(range(250))::INT AS t, unnest(labels) AS label,
                 unnest(scores) AS scores,
                 unnest(CASE WHEN len(features) = 250 THEN features END) AS signals
          FROM (SELECT DISTINCT * FROM scored_windows WHERE len(labels) = 250 AND len(scores) = 250))
    WHERE label BETWEEN 0 AND 11 AND len(scores) = 12 AND {_ALL_FINITE})"""

TIMESTEPS = f"""{_TIMESTEPS_CTE}
SELECT run_id, rec_id, win_id, t, seq, label, prediction, p_label, list_max(scores) AS p_top
FROM timesteps"""

CONFUSION_RATES = f"""{_TIMESTEPS_CTE},
classes AS (SELECT DISTINCT run_id, unnest([label, prediction]) AS class FROM timesteps)
SELECT run_id, label, prediction, count(t) AS n,
       count(t) / nullif(sum(count(t)) OVER (PARTITION BY run_id, label), 0) AS rate
FROM (SELECT run_id, class AS label FROM classes)
JOIN (SELECT run_id, class AS prediction FROM classes) USING (run_id)
LEFT JOIN timesteps USING (run_id, label, prediction)
GROUP BY run_id, label, prediction"""

SEQUENCE_RUN_REPORTS = f"""{_TIMESTEPS_CTE},
recalls AS (SELECT run_id, label, avg((label = prediction)::INT) AS recall FROM timesteps GROUP BY ALL)
SELECT run_id, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
       (SELECT avg(recall) FROM recalls WHERE recalls.run_id = timesteps.run_id) AS balanced_accuracy,
       avg(-ln(least(greatest(p_label, 1e-7), 1 - 1e-7))) AS loss,
       avg((label = prediction)::INT) FILTER (win_id % 2 = 0) AS accuracy_once
FROM timesteps GROUP BY run_id"""

TIMELINES = f"""{_TIMESTEPS_CTE}
SELECT run_id, rec_id, seq, v[1] AS acc_x, v[2] AS acc_y, v[3] AS acc_z,
       v[4] AS gyro_x, v[5] AS gyro_y, v[6] AS gyro_z, label, prediction
FROM (SELECT *, [CASE WHEN isfinite(s) AND len(signals) = 6 THEN s END FOR s IN signals] AS v
      FROM timesteps WHERE win_id % 2 = 0)"""

PREDICTION_SPANS = f"""
SELECT run_id, rec_id, min(seq) AS first_seq, max(seq) AS last_seq, prediction, count(*) AS n_steps,
       count(*) FILTER (label = prediction) AS n_correct
FROM (SELECT *, seq - row_number() OVER (PARTITION BY run_id, rec_id, prediction ORDER BY seq) AS island
      FROM ({TIMELINES}))
GROUP BY run_id, rec_id, prediction, island"""

LEARNING_CURVES = """
SELECT run_id, launch_no, last_step AS step,
       avg(loss) FILTER (is_train AND isfinite(loss)) AS train_loss,
       100 * sum(n_correct) FILTER (is_train) / nullif(sum(n_examples) FILTER (is_train), 0) AS train_acc,
       avg(loss) FILTER (is_val AND isfinite(loss)) AS val_loss,
       100 * sum(n_correct) FILTER (is_val) / nullif(sum(n_examples) FILTER (is_val), 0) AS val_acc
FROM (SELECT *, step AS own_step, (step + log_interval - 1) // log_interval * log_interval AS last_step,
             phase = 'train' AS is_train, phase = 'val' AND step % log_interval = 0 AS is_val
      FROM (SELECT DISTINCT * FROM train_steps) JOIN train_runs USING (run_id)
      WHERE log_interval > 0 AND step > 0)
GROUP BY run_id, launch_no, last_step, log_interval
HAVING count(DISTINCT own_step) FILTER (is_train) = log_interval"""

LATEST_METRICS = f"""
SELECT run_id, step, metric, arg_max(value, launch_no) AS value, max(launch_no) AS launch_no
FROM ({LEARNING_CURVES}) UNPIVOT (value FOR metric IN (train_loss, train_acc, val_loss, val_acc))
GROUP BY ALL"""

BEST_TRIALS = """
SELECT sweep_id, count(*) OVER (PARTITION BY sweep_id) AS n_trials, run_id, val_acc, bindings
FROM (SELECT run_id, 100 * sum(n_correct) / nullif(sum(n_examples), 0) AS val_acc
      FROM (SELECT DISTINCT * FROM train_steps WHERE phase = 'val'
            QUALIFY rank() OVER (PARTITION BY run_id ORDER BY launch_no DESC, step DESC) = 1)
      GROUP BY run_id)
JOIN train_runs USING (run_id)
WHERE sweep_id IS NOT NULL AND val_acc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY val_acc DESC, run_id) = 1"""

RESUME_POINTS = """
SELECT run_id,
       CASE WHEN count(step) = 0 THEN 'not_started'
            WHEN last(step ORDER BY launch_no, step) >= total_steps THEN 'finished'
            ELSE 'stopped' END AS status,
       max(launch_no) FILTER (saved) AS resume_launch_no,
       last(step ORDER BY launch_no, step) FILTER (saved) AS resume_step,
       least(count(*) FILTER (saved), CASE task WHEN 'sequence' THEN 5 ELSE 10 END)::INT AS n_kept
FROM (SELECT *, step = total_steps OR ckpt_interval > 0 AND step % nullif(ckpt_interval, 0) = 0 AS saved
      FROM train_runs LEFT JOIN (
          SELECT DISTINCT run_id, launch_no, step FROM train_steps WHERE phase = 'train' AND step > 0
      ) USING (run_id))
GROUP BY run_id, task, total_steps"""
