"""Plain SQL statements of what the jobs in :mod:`furlong.plans.jobs` return.

Each constant is one self-contained query over the tables registered as views
under their own names (``entries``, ``model_nodes``, ...). They are written
in portable SQL (run with DuckDB in the tests) and state each result the
simple way: global windows, recursive tree walks, exact sorts. The Spark jobs
compute the same rows with plans that scale; the tests compare the two.
"""

from __future__ import annotations

# Current entries: the latest loaded version of each entry.
_CURRENT = """
current_entries AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) AS _rn
    FROM entries) WHERE _rn = 1
)"""

# Date split: first floor(n * 0.7) rows by (date NULLS LAST, entry_id) train.
_SPLIT = (
    _CURRENT
    + """,
split_rows AS (
  SELECT *,
         ROW_NUMBER() OVER (ORDER BY prev_date NULLS LAST, entry_id) AS position,
         CASE WHEN ROW_NUMBER() OVER (ORDER BY prev_date NULLS LAST, entry_id)
                   <= FLOOR(COUNT(*) OVER () * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM current_entries
),
train_eligible AS (SELECT * FROM split_rows WHERE split = 'train' AND prev_rank > 1),
test_eligible AS (SELECT * FROM split_rows WHERE split = 'test' AND prev_rank > 1)"""
)

# Soft labels of the eligible training rows (alpha 3, gamma 0.3, eps 1e-6); the
# exponent is snapped to 10 decimals before exp, as the Spark expression does.
_TRAIN_LABELS = (
    _SPLIT
    + """,
train_best AS (
  SELECT race_id, MIN(prev_margin) AS best_margin FROM train_eligible
  WHERE race_id IS NOT NULL AND prev_margin IS NOT NULL AND NOT isnan(prev_margin)
  GROUP BY race_id
),
train_labelled AS (
  SELECT t.*,
         CASE WHEN t.race_id IS NOT NULL AND t.prev_margin IS NOT NULL AND NOT isnan(t.prev_margin)
              THEN t.prev_margin - b.best_margin END AS gap
  FROM train_eligible t LEFT JOIN train_best b ON t.race_id = b.race_id
),
training_rows AS (
  SELECT *, LEAST(GREATEST(EXP(-(FLOOR((3.0 * GREATEST(gap, 0.0) + 0.3 * (prev_rank - 2)) * 1e10 + 0.5) / 1e10)), 1e-6), 1 - 1e-6) AS y_soft
  FROM train_labelled WHERE gap IS NOT NULL
)"""
)


def _scored(rows: str, model_id: int, name: str) -> str:
    """Walk every tree of a model for every row of ``rows`` (recursive CTE).

    Leaf values are added in tree order, one after another, and the sum is
    snapped to 10 decimals, so equal scores stay equal whatever engine sums them.
    A walk that reaches a missing child or a leaf without a value adds 0.
    """
    value = (
        "CASE n.feature WHEN 'body_weight' THEN r.body_weight WHEN 'weight_change' THEN r.weight_change "
        "WHEN 'carried_weight' THEN r.carried_weight WHEN 'carried_ratio' THEN r.carried_ratio "
        "WHEN 'career_starts' THEN r.career_starts WHEN 'rest_interval' THEN r.rest_interval "
        "WHEN 'starts_since_layoff' THEN r.starts_since_layoff END"
    )
    left = (
        "CASE WHEN n.feature = 'sex' THEN (CASE WHEN r.sex IS NULL THEN COALESCE(n.missing_left, FALSE) "
        "ELSE COALESCE(list_contains(n.left_categories, r.sex), FALSE) END) "
        f"ELSE (CASE WHEN ({value}) IS NULL OR isnan({value}) THEN COALESCE(n.missing_left, FALSE) "
        f"ELSE ({value}) <= n.threshold END) END"
    )
    return f""",
{name}_nodes AS (SELECT DISTINCT tree_id, node_id, feature, threshold, left_categories, missing_left,
                        left_id, right_id, value FROM model_nodes WHERE model_id = {model_id}),
{name}_walk AS (
  SELECT r.entry_id, n.tree_id, n.node_id
  FROM {rows} r CROSS JOIN {name}_nodes n WHERE n.node_id = 0
  UNION ALL
  SELECT w.entry_id, w.tree_id, CASE WHEN {left} THEN n.left_id ELSE n.right_id END
  FROM {name}_walk w
  JOIN {name}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN {rows} r ON r.entry_id = w.entry_id
  WHERE n.feature IS NOT NULL
),
{name}_sums AS (
  SELECT w.entry_id, list_reduce(list(COALESCE(n.value, 0.0) ORDER BY w.tree_id), lambda a, b: a + b) AS total
  FROM {name}_walk w JOIN {name}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.entry_id
),
{name} AS (
  SELECT r.entry_id, FLOOR(COALESCE(s.total, 0.0) * 1e10 + 0.5) / 1e10 AS raw
  FROM {rows} r LEFT JOIN {name}_sums s ON s.entry_id = r.entry_id
)"""


_PREDICTIONS = (
    _SPLIT
    + _scored("test_eligible", 1, "holdout_raw")
    + """,
predictions AS (
  SELECT t.entry_id, t.race_id, t.prev_date, t.prev_rank, t.prev_margin, t.next_top3 AS true_label,
         1.0 / (1.0 + EXP(-s.raw)) AS pred_prob,
         CASE WHEN 1.0 / (1.0 + EXP(-s.raw)) >= 0.5 THEN 1 ELSE 0 END AS pred_label
  FROM test_eligible t JOIN holdout_raw s ON s.entry_id = t.entry_id
)"""
)

_ENTRY_COLS = (
    "entry_id, race_id, horse_id, horse_name, prev_date, prev_rank, prev_margin, next_top3, "
    "body_weight, weight_change, carried_weight, carried_ratio, career_starts, rest_interval, "
    "starts_since_layoff, sex, source_file, loaded_at"
)

CURRENT_ENTRIES_SQL = f"WITH {_CURRENT} SELECT {_ENTRY_COLS} FROM current_entries"

ELIGIBLE_ROWS_SQL = f"WITH {_CURRENT} SELECT {_ENTRY_COLS} FROM current_entries WHERE prev_rank > 1"

ENTRY_ISSUES_SQL = f"""WITH {_CURRENT}
SELECT entry_id, issue FROM (
  SELECT entry_id, 'missing_race' AS issue FROM current_entries WHERE race_id IS NULL
  UNION ALL SELECT entry_id, 'default_race' FROM current_entries WHERE race_id = 1900010100000000
  UNION ALL SELECT entry_id, 'missing_date' FROM current_entries WHERE prev_date IS NULL
  UNION ALL SELECT entry_id, 'missing_rank' FROM current_entries WHERE prev_rank IS NULL
  UNION ALL SELECT entry_id, 'rank_zero' FROM current_entries WHERE prev_rank = 0
  UNION ALL SELECT entry_id, 'missing_margin' FROM current_entries WHERE prev_margin IS NULL OR isnan(prev_margin)
  UNION ALL SELECT entry_id, 'missing_feature' FROM current_entries
    WHERE body_weight IS NULL OR isnan(body_weight) OR weight_change IS NULL OR isnan(weight_change)
       OR carried_weight IS NULL OR isnan(carried_weight) OR carried_ratio IS NULL OR isnan(carried_ratio)
       OR career_starts IS NULL OR isnan(career_starts) OR rest_interval IS NULL OR isnan(rest_interval)
       OR starts_since_layoff IS NULL OR isnan(starts_since_layoff)
  UNION ALL SELECT entry_id, 'unknown_sex' FROM current_entries WHERE sex IS NULL OR sex NOT IN ('牡', '牝', 'セ')
)"""

TABLE_PROFILE_SQL = """
WITH t AS (SELECT COUNT(*) AS n FROM entries)
SELECT column_name, role, kind, TRUE AS present, t.n AS n_rows, 18 AS n_columns, n_missing
FROM t, (
  SELECT 'prev_rank' AS column_name, 'required' AS role, CAST(NULL AS VARCHAR) AS kind, COUNT(*) FILTER (WHERE prev_rank IS NULL) AS n_missing FROM entries
  UNION ALL SELECT 'race_id', 'required', NULL, COUNT(*) FILTER (WHERE race_id IS NULL) FROM entries
  UNION ALL SELECT 'prev_margin', 'required', NULL, COUNT(*) FILTER (WHERE prev_margin IS NULL OR isnan(prev_margin)) FROM entries
  UNION ALL SELECT 'next_top3', 'required', NULL, COUNT(*) FILTER (WHERE next_top3 IS NULL) FROM entries
  UNION ALL SELECT 'prev_date', 'required', NULL, COUNT(*) FILTER (WHERE prev_date IS NULL) FROM entries
  UNION ALL SELECT 'body_weight', 'feature', 'numeric', COUNT(*) FILTER (WHERE body_weight IS NULL OR isnan(body_weight)) FROM entries
  UNION ALL SELECT 'weight_change', 'feature', 'numeric', COUNT(*) FILTER (WHERE weight_change IS NULL OR isnan(weight_change)) FROM entries
  UNION ALL SELECT 'carried_weight', 'feature', 'numeric', COUNT(*) FILTER (WHERE carried_weight IS NULL OR isnan(carried_weight)) FROM entries
  UNION ALL SELECT 'carried_ratio', 'feature', 'numeric', COUNT(*) FILTER (WHERE carried_ratio IS NULL OR isnan(carried_ratio)) FROM entries
  UNION ALL SELECT 'career_starts', 'feature', 'numeric', COUNT(*) FILTER (WHERE career_starts IS NULL OR isnan(career_starts)) FROM entries
  UNION ALL SELECT 'rest_interval', 'feature', 'numeric', COUNT(*) FILTER (WHERE rest_interval IS NULL OR isnan(rest_interval)) FROM entries
  UNION ALL SELECT 'starts_since_layoff', 'feature', 'numeric', COUNT(*) FILTER (WHERE starts_since_layoff IS NULL OR isnan(starts_since_layoff)) FROM entries
  UNION ALL SELECT 'sex', 'feature', 'category', COUNT(*) FILTER (WHERE sex IS NULL) FROM entries
) c"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {_SPLIT} SELECT entry_id, prev_date, position, split FROM split_rows"

SPLIT_COUNTS_SQL = f"""WITH {_SPLIT}
SELECT p.split, COUNT(s.entry_id) AS n_rows,
       COUNT(*) FILTER (WHERE s.prev_rank > 1) AS n_eligible,
       COUNT(*) FILTER (WHERE s.prev_rank > 1 AND s.next_top3 = 1) AS n_positive
FROM (VALUES ('train'), ('test')) p(split) LEFT JOIN split_rows s ON s.split = p.split
GROUP BY p.split"""

STRADDLING_RACES_SQL = f"""WITH {_SPLIT}
SELECT race_id, COUNT(*) FILTER (WHERE split = 'train') AS n_train, COUNT(*) FILTER (WHERE split = 'test') AS n_test
FROM split_rows WHERE race_id IS NOT NULL GROUP BY race_id
HAVING COUNT(*) FILTER (WHERE split = 'train') > 0 AND COUNT(*) FILTER (WHERE split = 'test') > 0"""

_GAP = (
    _CURRENT
    + """,
eligible AS (SELECT * FROM current_entries WHERE prev_rank > 1),
best AS (
  SELECT race_id, MIN(prev_margin) AS best_margin FROM eligible
  WHERE race_id IS NOT NULL AND prev_margin IS NOT NULL AND NOT isnan(prev_margin) GROUP BY race_id
),
gapped AS (
  SELECT e.*, b.best_margin,
         CASE WHEN e.race_id IS NOT NULL AND e.prev_margin IS NOT NULL AND NOT isnan(e.prev_margin)
              THEN e.prev_margin - b.best_margin END AS gap
  FROM eligible e LEFT JOIN best b ON e.race_id = b.race_id
)"""
)

GAP_TO_BEST_SQL = f"WITH {_GAP} SELECT entry_id, race_id, prev_margin, best_margin, gap FROM gapped"

SOFT_LABEL_SQL = f"""WITH {_GAP}
SELECT entry_id, race_id, prev_rank, prev_margin, gap,
       CASE WHEN gap IS NOT NULL THEN LEAST(GREATEST(EXP(-(FLOOR((3.0 * GREATEST(gap, 0.0) + 0.3 * (prev_rank - 2)) * 1e10 + 0.5) / 1e10)), 1e-6), 1 - 1e-6) END AS y_soft
FROM gapped"""

TRAINING_FRAME_SQL = f"""WITH {_TRAIN_LABELS}
SELECT entry_id, race_id,
       CASE WHEN isnan(body_weight) THEN NULL ELSE body_weight END AS body_weight,
       CASE WHEN isnan(weight_change) THEN NULL ELSE weight_change END AS weight_change,
       CASE WHEN isnan(carried_weight) THEN NULL ELSE carried_weight END AS carried_weight,
       CASE WHEN isnan(carried_ratio) THEN NULL ELSE carried_ratio END AS carried_ratio,
       CASE WHEN isnan(career_starts) THEN NULL ELSE career_starts END AS career_starts,
       CASE WHEN isnan(rest_interval) THEN NULL ELSE rest_interval END AS rest_interval,
       CASE WHEN isnan(starts_since_layoff) THEN NULL ELSE starts_since_layoff END AS starts_since_layoff,
       sex, y_soft, next_top3
FROM training_rows"""

LABEL_SLICE_SQL = f"""WITH {_TRAIN_LABELS},
rng AS (SELECT MIN(y_soft) AS lo, MAX(y_soft) AS hi FROM training_rows),
edges AS (
  SELECT i, CASE WHEN i = 0 THEN lo - (hi - lo) * 0.001 WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS e
  FROM rng, range(0, 11) r(i)
),
binned AS (
  SELECT t.y_soft, t.next_top3,
         (SELECT MIN(i) FROM edges WHERE i >= 1 AND t.y_soft <= e) AS bin
  FROM training_rows t
)
SELECT b.bin, l.e AS bin_left, r.e AS bin_right, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE b.next_top3 = 1) AS positives,
       COUNT(*) FILTER (WHERE b.next_top3 = 1) / COUNT(*) AS positive_rate
FROM binned b JOIN edges l ON l.i = b.bin - 1 JOIN edges r ON r.i = b.bin
GROUP BY b.bin, l.e, r.e"""

# Soft-label bins of label_slice, counted per month of the previous race.
LABEL_DRIFT_SQL = f"""WITH {_TRAIN_LABELS},
rng AS (SELECT MIN(y_soft) AS lo, MAX(y_soft) AS hi FROM training_rows),
edges AS (
  SELECT i, CASE WHEN i = 0 THEN lo - (hi - lo) * 0.001 WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS e
  FROM rng, range(0, 11) r(i)
),
binned AS (
  SELECT CAST(date_trunc('month', t.prev_date) AS DATE) AS month, t.y_soft, t.next_top3,
         (SELECT MIN(i) FROM edges WHERE i >= 1 AND t.y_soft <= e) AS bin
  FROM training_rows t
)
SELECT b.month, b.bin, l.e AS bin_left, r.e AS bin_right, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE b.next_top3 = 1) AS positives,
       COUNT(*) FILTER (WHERE b.next_top3 = 1) / COUNT(*) AS positive_rate
FROM binned b JOIN edges l ON l.i = b.bin - 1 JOIN edges r ON r.i = b.bin
GROUP BY b.month, b.bin, l.e, r.e"""

FEATURE_PROJECTION_SQL = f"""WITH {_CURRENT}
SELECT entry_id,
       CASE WHEN isnan(body_weight) THEN NULL ELSE body_weight END AS body_weight,
       CASE WHEN isnan(weight_change) THEN NULL ELSE weight_change END AS weight_change,
       CASE WHEN isnan(carried_weight) THEN NULL ELSE carried_weight END AS carried_weight,
       CASE WHEN isnan(carried_ratio) THEN NULL ELSE carried_ratio END AS carried_ratio,
       CASE WHEN isnan(career_starts) THEN NULL ELSE career_starts END AS career_starts,
       CASE WHEN isnan(rest_interval) THEN NULL ELSE rest_interval END AS rest_interval,
       CASE WHEN isnan(starts_since_layoff) THEN NULL ELSE starts_since_layoff END AS starts_since_layoff,
       sex
FROM current_entries WHERE prev_rank > 1"""

CATEGORY_ENCODE_SQL = f"""WITH {_SPLIT},
dict AS (
  SELECT sex, CAST(ROW_NUMBER() OVER (ORDER BY sex) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT sex FROM train_eligible WHERE sex IS NOT NULL)
)
SELECT s.entry_id, s.sex, COALESCE(d.code, (SELECT COUNT(*) FROM dict)) AS sex_code
FROM split_rows s LEFT JOIN dict d ON d.sex = s.sex
WHERE s.prev_rank > 1"""

GROUP_KFOLD_SQL = f"""WITH {_SPLIT},
races AS (
  SELECT race_id, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, race_id) - 1 AS r
  FROM train_eligible WHERE race_id IS NOT NULL GROUP BY race_id
)
SELECT t.entry_id, t.race_id, CAST(r.r % 5 AS INTEGER) AS fold
FROM train_eligible t JOIN races r ON r.race_id = t.race_id"""

FOLD_SUMMARY_SQL = f"""WITH {_SPLIT},
races AS (
  SELECT race_id, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, race_id) - 1 AS r
  FROM train_eligible WHERE race_id IS NOT NULL GROUP BY race_id
),
folded AS (SELECT t.*, r.r % 5 AS fold FROM train_eligible t JOIN races r ON r.race_id = t.race_id)
SELECT CAST(f.fold AS INTEGER) AS fold, COUNT(x.entry_id) AS n_rows, COUNT(DISTINCT x.race_id) AS n_races,
       COUNT(*) FILTER (WHERE x.next_top3 = 1) AS n_positive
FROM range(0, 5) f(fold) LEFT JOIN folded x ON x.fold = f.fold GROUP BY f.fold"""

FOLD_BALANCE_BY_MONTH_SQL = f"""WITH {_SPLIT},
races AS (
  SELECT race_id, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, race_id) - 1 AS r
  FROM train_eligible WHERE race_id IS NOT NULL GROUP BY race_id
),
folded AS (SELECT t.*, r.r % 5 AS fold FROM train_eligible t JOIN races r ON r.race_id = t.race_id),
counts AS (
  SELECT fold, CAST(date_trunc('month', prev_date) AS DATE) AS month, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE next_top3 = 1) AS n_positive
  FROM folded GROUP BY ALL
)
SELECT CAST(fold AS INTEGER) AS fold, month, n_rows, n_positive, n_positive / n_rows AS positive_rate,
       n_rows / SUM(n_rows) OVER (PARTITION BY month) AS month_share
FROM counts"""

RAW_SCORE_SQL = (
    "WITH RECURSIVE "
    + _CURRENT
    + ", eligible AS (SELECT * FROM current_entries WHERE prev_rank > 1)"
    + _scored("eligible", 1, "eligible_raw")
    + " SELECT entry_id, raw FROM eligible_raw"
)

PROB_AND_LABEL_SQL = (
    "WITH RECURSIVE "
    + _CURRENT
    + ", eligible AS (SELECT * FROM current_entries WHERE prev_rank > 1)"
    + _scored("eligible", 1, "eligible_raw")
    + """
SELECT entry_id, raw, 1.0 / (1.0 + EXP(-raw)) AS pred_prob,
       CASE WHEN 1.0 / (1.0 + EXP(-raw)) >= (SELECT prob_threshold FROM model_meta WHERE model_id = 1) THEN 1 ELSE 0 END AS pred_label
FROM eligible_raw"""
)

PREDICTION_FRAME_SQL = "WITH RECURSIVE " + _PREDICTIONS + " SELECT * FROM predictions"

RACE_PICK_HITS_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
raced AS (SELECT * FROM predictions WHERE race_id <> 1900010100000000),
picks AS (
  SELECT race_id, true_label, ROW_NUMBER() OVER (PARTITION BY race_id ORDER BY pred_prob DESC, entry_id) AS pick
  FROM raced
)
SELECT CAST(pick AS INTEGER) AS pick, COUNT(*) AS n_races, COUNT(*) FILTER (WHERE true_label = 1) AS hits,
       COUNT(*) FILTER (WHERE true_label = 1) / COUNT(*) AS hit_rate,
       (SELECT AVG(CAST(true_label AS DOUBLE)) FROM raced) AS base_rate
FROM picks WHERE pick <= 3 GROUP BY pick"""
)

_AUC_CORE = """,
per_score AS (
  SELECT pred_prob, COUNT(*) FILTER (WHERE true_label = 1) AS pos, COUNT(*) FILTER (WHERE true_label = 0) AS neg
  FROM predictions GROUP BY pred_prob
),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (ORDER BY pred_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM per_score
)"""

ROC_AUC_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + _AUC_CORE
    + """
SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (neg_before + neg / 2.0)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc,
       COALESCE(SUM(pos), 0) AS n_pos, COALESCE(SUM(neg), 0) AS n_neg
FROM cum"""
)

ROC_CURVE_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
per_score AS (
  SELECT pred_prob, COUNT(*) FILTER (WHERE true_label = 1) AS pos, COUNT(*) FILTER (WHERE true_label = 0) AS neg
  FROM predictions GROUP BY pred_prob
),
pts AS (
  SELECT pred_prob AS threshold,
         SUM(pos) OVER (ORDER BY pred_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         SUM(neg) OVER (ORDER BY pred_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM per_score
),
linked AS (
  SELECT *, LAG(tp) OVER w AS tp_prev, LEAD(tp) OVER w AS tp_next, LAG(fp) OVER w AS fp_prev, LEAD(fp) OVER w AS fp_next
  FROM pts WINDOW w AS (ORDER BY threshold DESC)
),
kept AS (
  SELECT threshold, tp, fp FROM linked
  WHERE tp_prev IS NULL OR tp_next IS NULL
     OR NOT (tp_prev - 2 * tp + tp_next = 0 AND fp_prev - 2 * fp + fp_next = 0)
),
allpts AS (
  SELECT CAST(NULL AS DOUBLE) AS threshold, 0 AS tp, 0 AS fp, 0 AS ord
  UNION ALL SELECT threshold, tp, fp, 1 FROM kept
),
totals AS (SELECT COUNT(*) FILTER (WHERE true_label = 1) AS p, COUNT(*) FILTER (WHERE true_label = 0) AS n FROM predictions)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ord, threshold DESC) - 1 AS INTEGER) AS point, threshold,
       CASE WHEN n > 0 THEN fp / n END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr
FROM allpts, totals"""
)

CONFUSION_MATRIX_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """
SELECT t.true_label, p.predicted,
       (SELECT COUNT(*) FROM predictions x WHERE x.true_label = t.true_label
          AND CASE WHEN x.pred_prob >= 0.5 THEN 1 ELSE 0 END = p.predicted) AS n
FROM (VALUES (0), (1)) t(true_label), (VALUES (0), (1)) p(predicted)"""
)

CLASSIFICATION_REPORT_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
c AS (
  SELECT CAST(COUNT(*) FILTER (WHERE true_label = 0 AND pred_prob < 0.5) AS DOUBLE) AS tn,
         CAST(COUNT(*) FILTER (WHERE true_label = 0 AND pred_prob >= 0.5) AS DOUBLE) AS fp,
         CAST(COUNT(*) FILTER (WHERE true_label = 1 AND pred_prob < 0.5) AS DOUBLE) AS fn,
         CAST(COUNT(*) FILTER (WHERE true_label = 1 AND pred_prob >= 0.5) AS DOUBLE) AS tp
  FROM predictions
),
m AS (
  SELECT *, tn + fp AS s0, fn + tp AS s1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1
  FROM c
),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1, s0 + s1 AS total
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN (tn + tp) / total ELSE 0 END, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (f0 * s0 + f1 * s1) / total ELSE 0 END, CAST(total AS BIGINT) FROM f"""
)

THRESHOLD_SWEEP_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """
SELECT t.threshold,
       COUNT(p.entry_id) FILTER (WHERE p.true_label = 0 AND p.pred_prob < t.threshold) AS tn,
       COUNT(p.entry_id) FILTER (WHERE p.true_label = 0 AND p.pred_prob >= t.threshold) AS fp,
       COUNT(p.entry_id) FILTER (WHERE p.true_label = 1 AND p.pred_prob < t.threshold) AS fn,
       COUNT(p.entry_id) FILTER (WHERE p.true_label = 1 AND p.pred_prob >= t.threshold) AS tp,
       CASE WHEN COUNT(p.entry_id) > 0 THEN
         (COUNT(p.entry_id) FILTER (WHERE p.true_label = 0 AND p.pred_prob < t.threshold)
          + COUNT(p.entry_id) FILTER (WHERE p.true_label = 1 AND p.pred_prob >= t.threshold)) / COUNT(p.entry_id) END AS accuracy
FROM (VALUES (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE)) t(threshold) LEFT JOIN predictions p ON TRUE
GROUP BY t.threshold"""
)

CALIBRATION_BINS_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
rng AS (SELECT MIN(pred_prob) AS lo, MAX(pred_prob) AS hi FROM predictions),
edges AS (
  SELECT i, CASE WHEN i = 0 THEN lo - (hi - lo) * 0.001 WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS e
  FROM rng, range(0, 11) r(i)
),
binned AS (
  SELECT p.pred_prob, p.true_label, (SELECT MIN(i) FROM edges WHERE i >= 1 AND p.pred_prob <= e) AS bin
  FROM predictions p
)
SELECT CAST(b.bin AS INTEGER) AS bin, l.e AS bin_left, r.e AS bin_right, (l.e + r.e) / 2 AS bin_center,
       COUNT(*) AS count, COUNT(*) FILTER (WHERE b.true_label = 1) AS positive_count,
       COUNT(*) FILTER (WHERE b.true_label = 1) / COUNT(*) AS accuracy
FROM binned b JOIN edges l ON l.i = b.bin - 1 JOIN edges r ON r.i = b.bin
GROUP BY b.bin, l.e, r.e"""
)

SCORE_HISTOGRAM_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
rng AS (
  SELECT true_label,
         CASE WHEN MIN(pred_prob) = MAX(pred_prob) THEN MIN(pred_prob) - 0.5 ELSE MIN(pred_prob) END AS lo,
         CASE WHEN MIN(pred_prob) = MAX(pred_prob) THEN MAX(pred_prob) + 0.5 ELSE MAX(pred_prob) END AS hi
  FROM predictions GROUP BY true_label
),
edges AS (
  SELECT true_label, i, CASE WHEN i = 50 THEN hi ELSE lo + i * ((hi - lo) / 50) END AS e FROM rng, range(0, 51) r(i)
),
binned AS (
  SELECT p.true_label, (SELECT MAX(i) FROM edges e WHERE e.true_label = p.true_label AND i <= 49 AND p.pred_prob >= e.e) + 1 AS bin
  FROM predictions p
)
SELECT l.true_label, CAST(l.i + 1 AS INTEGER) AS bin, l.e AS bin_left, r.e AS bin_right,
       (SELECT COUNT(*) FROM binned b WHERE b.true_label = l.true_label AND b.bin = l.i + 1) AS count
FROM edges l JOIN edges r ON r.true_label = l.true_label AND r.i = l.i + 1"""
)

SCORE_BOX_STATS_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
q AS (
  SELECT true_label, COUNT(*) AS n,
         quantile_cont(pred_prob, 0.25) AS q1, quantile_cont(pred_prob, 0.5) AS median, quantile_cont(pred_prob, 0.75) AS q3
  FROM predictions GROUP BY true_label
)
SELECT q.true_label, q.n, q.q1, q.median, q.q3,
       MIN(p.pred_prob) FILTER (WHERE p.pred_prob >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       MAX(p.pred_prob) FILTER (WHERE p.pred_prob <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE p.pred_prob < q.q1 - 1.5 * (q.q3 - q.q1) OR p.pred_prob > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN predictions p ON p.true_label = q.true_label
GROUP BY q.true_label, q.n, q.q1, q.median, q.q3"""
)

TOP_PREDICTIONS_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pred_prob DESC, entry_id) AS INTEGER) AS position,
       entry_id, race_id, prev_rank, pred_prob, true_label
FROM predictions ORDER BY pred_prob DESC, entry_id LIMIT 10"""
)

ERROR_COUNTS_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """
SELECT COUNT(*) FILTER (WHERE pred_label = 1 AND true_label = 0) AS false_positives,
       COUNT(*) FILTER (WHERE pred_label = 0 AND true_label = 1) AS false_negatives
FROM predictions"""
)

HIGH_CONFIDENCE_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """
SELECT COUNT(*) FILTER (WHERE pred_prob >= 0.7) AS n_selected,
       COUNT(*) FILTER (WHERE pred_prob >= 0.7 AND true_label = 1) AS n_hits,
       CASE WHEN COUNT(*) FILTER (WHERE pred_prob >= 0.7) > 0
            THEN COUNT(*) FILTER (WHERE pred_prob >= 0.7 AND true_label = 1) / COUNT(*) FILTER (WHERE pred_prob >= 0.7) END AS hit_rate
FROM predictions"""
)

MISCLASSIFIED_ROWS_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """
SELECT entry_id, race_id, prev_rank, pred_prob, true_label, pred_label,
       CASE WHEN pred_label = 1 THEN 'false_positive' ELSE 'false_negative' END AS error_kind
FROM predictions WHERE pred_label <> true_label"""
)

AUC_BY_MONTH_SQL = (
    "WITH RECURSIVE "
    + _PREDICTIONS
    + """,
per_score AS (
  SELECT date_trunc('month', prev_date) AS month, pred_prob,
         COUNT(*) FILTER (WHERE true_label = 1) AS pos, COUNT(*) FILTER (WHERE true_label = 0) AS neg
  FROM predictions GROUP BY ALL
),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY month ORDER BY pred_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM per_score
)
SELECT CAST(month AS DATE) AS month, SUM(pos + neg) AS n, SUM(pos) AS n_pos, SUM(pos) / SUM(pos + neg) AS positive_rate,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (nb + neg / 2.0)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc
FROM cum GROUP BY month"""
)

MODEL_SUMMARY_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT * FROM model_nodes),
d AS (
  SELECT model_id, tree_id, node_id, 0 AS depth FROM n WHERE node_id = 0
  UNION ALL
  SELECT c.model_id, c.tree_id, c.node_id, d.depth + 1
  FROM d JOIN n p ON p.model_id = d.model_id AND p.tree_id = d.tree_id AND p.node_id = d.node_id
  JOIN n c ON c.model_id = p.model_id AND c.tree_id = p.tree_id AND (c.node_id = p.left_id OR c.node_id = p.right_id)
  WHERE p.feature IS NOT NULL
)
SELECT s.model_id, s.num_trees, s.num_nodes, s.num_leaves, m.max_depth, s.features_used
FROM (SELECT model_id, CAST(COUNT(DISTINCT tree_id) AS INTEGER) AS num_trees, COUNT(*) AS num_nodes,
             COUNT(*) FILTER (WHERE feature IS NULL) AS num_leaves, CAST(COUNT(DISTINCT feature) AS INTEGER) AS features_used
      FROM n GROUP BY model_id) s
JOIN (SELECT model_id, CAST(MAX(depth) AS INTEGER) AS max_depth FROM d GROUP BY model_id) m ON m.model_id = s.model_id"""

MODEL_TRUNCATE_SQL = "SELECT * FROM model_nodes WHERE model_id = 2 AND tree_id < 120"

_IMPORTANCE = """
names AS (SELECT UNNEST(feature_names) AS feature FROM model_meta WHERE model_id = 1),
used AS (SELECT feature, SUM(gain) AS gain, COUNT(*) AS split FROM model_nodes WHERE model_id = 1 AND feature IS NOT NULL GROUP BY feature),
imp AS (SELECT n.feature, COALESCE(u.gain, 0) AS gain, CAST(COALESCE(u.split, 0) AS DOUBLE) AS split FROM names n LEFT JOIN used u ON u.feature = n.feature)"""

FEATURE_IMPORTANCE_SQL = f"""WITH {_IMPORTANCE}
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY gain DESC, feature) AS INTEGER) AS position, feature, gain AS importance FROM imp
) WHERE position <= 30"""

IMPORTANCE_COMPARE_SQL = f"""WITH {_IMPORTANCE},
long AS (SELECT 'gain' AS importance_type, feature, gain AS importance FROM imp
         UNION ALL SELECT 'split', feature, split FROM imp)
SELECT * FROM (
  SELECT importance_type,
         CAST(ROW_NUMBER() OVER (PARTITION BY importance_type ORDER BY importance DESC, feature) AS INTEGER) AS position,
         feature, importance FROM long
) WHERE position <= 20"""

MODEL_LOAD_SQL = """
WITH t AS (SELECT model_id, CAST(COUNT(DISTINCT tree_id) AS INTEGER) AS num_trees FROM model_nodes GROUP BY model_id)
SELECT m.model_id, CAST(f.i - 1 AS INTEGER) AS position, f.feature,
       CASE WHEN list_contains(COALESCE(m.cat_cols, []), f.feature) THEN 'category' ELSE 'numeric' END AS kind,
       COALESCE(m.prob_threshold, 0.5) AS prob_threshold, COALESCE(t.num_trees, 0) AS num_trees
FROM model_meta m,
     (SELECT model_id AS mid, UNNEST(feature_names) AS feature, generate_subscripts(feature_names, 1) AS i FROM model_meta) f,
     t
WHERE f.mid = m.model_id AND t.model_id = m.model_id"""

_CARDS = (
    _scored("cards_eligible", 2, "cards_raw")
)

BATCH_PREDICT_SQL = (
    "WITH RECURSIVE cards_eligible AS (SELECT * FROM upcoming_entries WHERE prev_rank > 1)"
    + _CARDS
    + """
SELECT c.*, 1.0 / (1.0 + EXP(-s.raw)) AS pred_prob,
       CASE WHEN 1.0 / (1.0 + EXP(-s.raw)) >= (SELECT prob_threshold FROM model_meta WHERE model_id = 2) THEN 1 ELSE 0 END AS pred_label
FROM cards_eligible c JOIN cards_raw s ON s.entry_id = c.entry_id"""
)

CARD_TOP3_PICKS_SQL = (
    "WITH RECURSIVE cards_eligible AS (SELECT * FROM upcoming_entries WHERE prev_rank > 1)"
    + _CARDS
    + """,
scored AS (SELECT c.*, 1.0 / (1.0 + EXP(-s.raw)) AS pred_prob FROM cards_eligible c JOIN cards_raw s ON s.entry_id = c.entry_id)
SELECT card_race_id, pick, entry_id, horse_id, pred_prob FROM (
  SELECT card_race_id, CAST(ROW_NUMBER() OVER (PARTITION BY card_race_id ORDER BY pred_prob DESC, entry_id) AS INTEGER) AS pick,
         entry_id, horse_id, pred_prob FROM scored
) WHERE pick <= 3"""
)

CARD_EXPOSURE_SQL = (
    "WITH RECURSIVE cards_eligible AS (SELECT * FROM upcoming_entries WHERE prev_rank > 1)"
    + _CARDS
    + """,
scored AS (
  SELECT c.card_race_id, 1.0 / (1.0 + EXP(-s.raw)) AS pred_prob
  FROM cards_eligible c JOIN cards_raw s ON s.entry_id = c.entry_id
)
SELECT card_race_id, COUNT(*) AS n_runners,
       COUNT(*) FILTER (WHERE pred_prob >= (SELECT prob_threshold FROM model_meta WHERE model_id = 2)) AS n_picks,
       MIN(pred_prob) AS min_prob, MAX(pred_prob) AS max_prob, AVG(pred_prob) AS mean_prob,
       STDDEV_SAMP(pred_prob) AS std_prob
FROM scored GROUP BY card_race_id"""
)

MODEL_COMPARE_SQL = (
    "WITH RECURSIVE "
    + _SPLIT
    + _scored("test_eligible", 1, "m1_raw")
    + _scored("test_eligible", 2, "m2_raw")
    + """,
predictions AS (
  SELECT 1 AS model_id, t.next_top3 AS true_label, 1.0 / (1.0 + EXP(-s.raw)) AS pred_prob
  FROM test_eligible t JOIN m1_raw s ON s.entry_id = t.entry_id
  UNION ALL
  SELECT 2, t.next_top3, 1.0 / (1.0 + EXP(-s.raw)) FROM test_eligible t JOIN m2_raw s ON s.entry_id = t.entry_id
),
per_score AS (
  SELECT model_id, pred_prob, COUNT(*) FILTER (WHERE true_label = 1) AS pos, COUNT(*) FILTER (WHERE true_label = 0) AS neg
  FROM predictions GROUP BY ALL
),
cum AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_id ORDER BY pred_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM per_score),
aucs AS (
  SELECT model_id, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (nb + neg / 2.0)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc
  FROM cum GROUP BY model_id
)
SELECT CAST(p.model_id AS BIGINT) AS model_id, COUNT(*) AS n, a.auc, AVG(p.pred_prob) AS mean_prob,
       AVG(CASE WHEN p.pred_prob >= m.prob_threshold THEN 1.0 ELSE 0.0 END) AS positive_share
FROM predictions p JOIN aucs a ON a.model_id = p.model_id JOIN model_meta m ON m.model_id = p.model_id
GROUP BY p.model_id, a.auc"""
)

# ---------------------------------------------------------------- study logs

TRIAL_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT study_id, trial, state, value FROM study_trials),
best AS (
  SELECT study_id, trial FROM (
    SELECT study_id, trial, ROW_NUMBER() OVER (PARTITION BY study_id ORDER BY value DESC, trial) AS r
    FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL) WHERE r = 1
)
SELECT t.study_id, t.trial, t.state, COALESCE(t.value, 0) AS value_or_zero,
       MAX(CASE WHEN t.state = 'COMPLETE' THEN t.value END) OVER (PARTITION BY t.study_id ORDER BY t.trial
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       b.trial IS NOT NULL AS is_best
FROM t LEFT JOIN best b ON b.study_id = t.study_id AND b.trial = t.trial"""

BEST_TRIAL_SQL = """
WITH t AS (SELECT DISTINCT study_id, trial, state, value, params FROM study_trials),
best AS (
  SELECT * FROM (
    SELECT study_id, trial, value, params, ROW_NUMBER() OVER (PARTITION BY study_id ORDER BY value DESC, trial) AS r
    FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL) WHERE r = 1
)
SELECT study_id, trial AS best_trial, value AS best_value, p.name AS param, p.value AS value
FROM (SELECT study_id, trial, value, UNNEST(params) AS p FROM best)"""

STUDY_RESUME_STATE_SQL = """
WITH t AS (SELECT DISTINCT study_id, trial, state FROM study_trials)
SELECT study_id,
       COUNT(*) FILTER (WHERE state IN ('COMPLETE', 'PRUNED', 'FAIL')) AS n_finished,
       COALESCE(list_sort(list(trial) FILTER (WHERE state = 'RUNNING')), []) AS stale_trials,
       CAST(MAX(trial) + 1 AS INTEGER) AS next_trial,
       CAST(GREATEST(0, 100 - COUNT(*) FILTER (WHERE state IN ('COMPLETE', 'PRUNED', 'FAIL'))
                      - COUNT(*) FILTER (WHERE state = 'RUNNING')) AS INTEGER) AS remaining
FROM t GROUP BY study_id"""

EARLY_STOPPING_SQL = """
WITH c AS (SELECT DISTINCT study_id, trial, fold, iteration, auc FROM trial_curves),
marked AS (
  SELECT *, auc > COALESCE(MAX(auc) OVER (PARTITION BY study_id, trial, fold ORDER BY iteration
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e300) AS is_new
  FROM c
),
running AS (
  SELECT *, MAX(CASE WHEN is_new THEN iteration END) OVER (PARTITION BY study_id, trial, fold ORDER BY iteration
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_it
  FROM marked
),
fired AS (
  SELECT study_id, trial, fold, MIN(iteration) AS stop_it FROM running WHERE iteration - best_it >= 200 GROUP BY ALL
),
ends AS (
  SELECT r.study_id, r.trial, r.fold,
         COALESCE(f.stop_it, MAX(r.iteration)) AS last_iteration, f.stop_it IS NOT NULL AS stopped
  FROM running r LEFT JOIN fired f USING (study_id, trial, fold) GROUP BY r.study_id, r.trial, r.fold, f.stop_it
)
SELECT e.study_id, e.trial, e.fold, r.best_it AS best_iteration, b.auc AS best_auc, e.stopped, e.last_iteration
FROM ends e
JOIN running r ON r.study_id = e.study_id AND r.trial = e.trial AND r.fold = e.fold AND r.iteration = e.last_iteration
JOIN running b ON b.study_id = e.study_id AND b.trial = e.trial AND b.fold = e.fold AND b.iteration = r.best_it"""

TRIAL_PRUNING_SQL = """
WITH c AS (SELECT DISTINCT study_id, trial, fold, iteration, auc FROM trial_curves WHERE fold = 0),
t AS (SELECT DISTINCT study_id, trial, state FROM study_trials),
cand AS (SELECT DISTINCT study_id, trial FROM c),
refs AS (SELECT DISTINCT c.study_id, c.trial FROM c JOIN t USING (study_id, trial) WHERE t.state = 'COMPLETE'),
nref AS (
  SELECT k.study_id, k.trial, COUNT(r.trial) AS n FROM cand k LEFT JOIN refs r ON r.study_id = k.study_id AND r.trial < k.trial
  GROUP BY k.study_id, k.trial
),
best AS (
  SELECT study_id, trial, iteration, MAX(auc) OVER (PARTITION BY study_id, trial ORDER BY iteration
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM c
),
med AS (
  SELECT b.study_id, b.trial, b.iteration, b.best, median(x.auc) AS med
  FROM best b JOIN nref n ON n.study_id = b.study_id AND n.trial = b.trial AND n.n >= 5
  JOIN refs r ON r.study_id = b.study_id AND r.trial < b.trial
  JOIN c x ON x.study_id = r.study_id AND x.trial = r.trial AND x.iteration = b.iteration
  GROUP BY b.study_id, b.trial, b.iteration, b.best
),
hit AS (SELECT study_id, trial, MIN(iteration) AS pruned_at FROM med WHERE best < med GROUP BY ALL)
SELECT k.study_id, k.trial, h.pruned_at IS NOT NULL AS pruned, CAST(h.pruned_at AS INTEGER) AS pruned_at
FROM cand k LEFT JOIN hit h USING (study_id, trial)"""

PARAM_IMPORTANCE_SQL = """
WITH t AS (SELECT DISTINCT study_id, trial, state, value, params FROM study_trials),
done AS (SELECT * FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL),
ok AS (SELECT study_id FROM done GROUP BY study_id HAVING COUNT(*) >= 2),
p AS (
  SELECT d.study_id, d.trial, d.value, u.p.name AS param, u.p.value AS pv
  FROM done d JOIN ok USING (study_id), (SELECT study_id AS s, trial AS tr, UNNEST(params) AS p FROM done) u
  WHERE u.s = d.study_id AND u.tr = d.trial
),
g AS (SELECT *, NTILE(4) OVER (PARTITION BY study_id, param ORDER BY pv, trial) AS grp,
             AVG(value) OVER (PARTITION BY study_id, param) AS mu FROM p),
gs AS (SELECT study_id, param, grp, COUNT(*) AS sz, AVG(value) AS gm, ANY_VALUE(mu) AS mu FROM g GROUP BY ALL),
num AS (SELECT study_id, param, SUM(sz * (gm - mu) * (gm - mu)) AS between_ss FROM gs GROUP BY ALL),
den AS (SELECT study_id, param, SUM((value - mu) * (value - mu)) AS total_ss FROM g GROUP BY ALL),
share AS (
  SELECT n.study_id, n.param, CASE WHEN d.total_ss > 0 THEN n.between_ss / d.total_ss ELSE 0 END AS share
  FROM num n JOIN den d USING (study_id, param)
)
SELECT study_id, param,
       CASE WHEN SUM(share) OVER (PARTITION BY study_id) > 0 THEN share / SUM(share) OVER (PARTITION BY study_id) ELSE 0 END AS importance
FROM share"""

LABEL_PARAM_GRID_SQL = f"""WITH {_SPLIT},
gapped AS (
  SELECT t.entry_id, t.prev_rank, t.next_top3,
         t.prev_margin - b.best_margin AS gap
  FROM train_eligible t JOIN (
    SELECT race_id, MIN(prev_margin) AS best_margin FROM train_eligible
    WHERE race_id IS NOT NULL AND prev_margin IS NOT NULL AND NOT isnan(prev_margin) GROUP BY race_id
  ) b ON t.race_id = b.race_id
  WHERE t.prev_margin IS NOT NULL AND NOT isnan(t.prev_margin)
),
grid AS (
  SELECT a.alpha, g.gamma FROM (VALUES (1.0::DOUBLE), (3.0::DOUBLE), (10.0::DOUBLE)) a(alpha),
                               (VALUES (0.0::DOUBLE), (0.3::DOUBLE), (1.0::DOUBLE)) g(gamma)
),
labelled AS (
  SELECT grid.alpha, grid.gamma, x.next_top3,
         LEAST(GREATEST(EXP(-(FLOOR((grid.alpha * GREATEST(x.gap, 0.0) + grid.gamma * (x.prev_rank - 2)) * 1e10 + 0.5) / 1e10)), 1e-6), 1 - 1e-6) AS y_soft
  FROM gapped x, grid
),
per_score AS (
  SELECT alpha, gamma, y_soft, COUNT(*) FILTER (WHERE next_top3 = 1) AS pos, COUNT(*) FILTER (WHERE next_top3 = 0) AS neg
  FROM labelled GROUP BY ALL
),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY alpha, gamma ORDER BY y_soft
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM per_score
),
aucs AS (
  SELECT alpha, gamma,
         CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (nb + neg / 2.0)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc
  FROM cum GROUP BY alpha, gamma
)
SELECT l.alpha, l.gamma, COUNT(*) AS n, AVG(l.y_soft) AS mean_label,
       AVG(l.y_soft) FILTER (WHERE l.next_top3 = 1) AS mean_label_pos, a.auc
FROM labelled l JOIN aucs a ON a.alpha = l.alpha AND a.gamma = l.gamma
GROUP BY l.alpha, l.gamma, a.auc"""


def _cumulative_walk(rows: str, model_id: int, name: str) -> str:
    """Per row and tree, the reached leaf value (same walk as :func:`_scored`)."""
    base = _scored(rows, model_id, name)
    return base.rsplit(",\n" + name + "_sums AS (", 1)[0] + f""",
{name}_leaves AS (
  SELECT w.entry_id, w.tree_id, n.value
  FROM {name}_walk w JOIN {name}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
)"""


AUC_BY_ITERATION_SQL = (
    "WITH RECURSIVE "
    + _SPLIT
    + _cumulative_walk("test_eligible", 2, "card_model")
    + """,
running AS (
  SELECT l.entry_id, CAST(l.tree_id + 1 AS INTEGER) AS iteration,
         SUM(l.value) OVER (PARTITION BY l.entry_id ORDER BY l.tree_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw
  FROM card_model_leaves l
),
scored AS (
  SELECT r.iteration, t.next_top3 AS y, 1.0 / (1.0 + EXP(-(FLOOR(r.raw * 1e10 + 0.5) / 1e10))) AS s
  FROM running r JOIN test_eligible t ON t.entry_id = r.entry_id
),
per_score AS (
  SELECT iteration, s, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY ALL
),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY iteration ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM per_score
)
SELECT iteration,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (nb + neg / 2.0)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc
FROM cum GROUP BY iteration"""
)
