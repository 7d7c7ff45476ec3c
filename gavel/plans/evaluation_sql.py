"""Reference SQL (DuckDB dialect) for the evaluation jobs, written the
literal way: a cross join with the 100 thresholds, pairwise ROC counts."""

from gavel.plans.features_sql import _AUCTION_FEATURES, _BASE, _SPLIT

_SCORED = f"""
{_BASE}, {_SPLIT}, {_AUCTION_FEATURES},
scored AS (
  SELECT f.auction_id, f.price, s.split, CAST(f.final_bid AS INTEGER) AS label,
    CAST(((f.auction_id * 31 + f.price * 17) % 70 + CASE WHEN f.final_bid THEN 30 ELSE 0 END) AS DOUBLE) / 100 AS score,
    a.bin_price, a.percent_off
  FROM feat f JOIN splits s ON s.auction_id = f.auction_id JOIN afeat a ON a.auction_id = f.auction_id),
val AS (SELECT * FROM scored WHERE split = 'validation'),
th AS (SELECT CAST(i AS DOUBLE) / 100 AS threshold FROM range(100) t(i)),
sweep AS (
  SELECT th.threshold,
    count(v.label) FILTER (WHERE v.label = 0 AND NOT v.score > th.threshold) AS tn,
    count(v.label) FILTER (WHERE v.label = 0 AND v.score > th.threshold) AS fp,
    count(v.label) FILTER (WHERE v.label = 1 AND NOT v.score > th.threshold) AS fn,
    count(v.label) FILTER (WHERE v.label = 1 AND v.score > th.threshold) AS tp
  FROM th LEFT JOIN val v ON true GROUP BY th.threshold),
sweep_f1 AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END::DOUBLE AS f1 FROM sweep),
best AS (SELECT threshold, f1 FROM sweep_f1 ORDER BY f1 DESC, threshold ASC LIMIT 1),
pred AS (
  SELECT s.*, b.threshold, CAST(s.score > b.threshold AS INTEGER) AS predicted FROM scored s, best b)
"""

SCORED_ROWS_SQL = f"WITH {_SCORED} SELECT * FROM scored"

THRESHOLD_SWEEP_SQL = f"WITH {_SCORED} SELECT threshold, tn, fp, fn, tp, f1 FROM sweep_f1"

BEST_F1_THRESHOLD_SQL = f"WITH {_SCORED} SELECT threshold, f1 FROM best"

MONEY_SWEEP_SQL = f"""
WITH {_SCORED}
SELECT th.threshold,
  CAST(coalesce(sum(v.bin_price) FILTER (WHERE v.label = 1 AND v.score > th.threshold), 0) AS BIGINT) AS total_won,
  coalesce(sum(v.price * (1 - v.percent_off / 100.0)) FILTER (WHERE v.label = 1 AND v.score > th.threshold), 0)::DOUBLE
    AS total_paid,
  CAST(coalesce(sum(v.bin_price) FILTER (WHERE v.label = 1 AND NOT v.score > th.threshold), 0) AS BIGINT)
    AS total_missed,
  coalesce(sum(v.price * (1 - v.percent_off / 100.0)) FILTER (WHERE v.label = 1 AND NOT v.score > th.threshold), 0)::DOUBLE
    AS total_missed_paid
FROM th LEFT JOIN val v ON true GROUP BY th.threshold
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED},
grid AS (SELECT s.split, l.label, p.predicted
         FROM (VALUES ('validation'), ('test')) s(split), (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(predicted)),
cells AS (
  SELECT g.split, g.label, g.predicted, count(x.label) AS count
  FROM grid g LEFT JOIN pred x ON x.split = g.split AND x.label = g.label AND x.predicted = g.predicted
  GROUP BY g.split, g.label, g.predicted),
normed AS (
  SELECT *, CASE WHEN split = 'validation' THEN sum(count) OVER (PARTITION BY split, predicted)
                 ELSE sum(count) OVER (PARTITION BY split, label) END AS den
  FROM cells)
SELECT split, label, predicted, count, CASE WHEN den > 0 THEN count / den ELSE 0 END::DOUBLE AS share,
  (SELECT threshold FROM best) AS threshold
FROM normed
"""

PRECISION_RECALL_SQL = f"""
WITH {_SCORED},
names AS (SELECT * FROM (VALUES ('validation'), ('test')) v(split)),
c AS (
  SELECT n.split,
    count(x.label) FILTER (WHERE x.label = 1 AND x.predicted = 1) AS tp,
    count(x.label) FILTER (WHERE x.label = 0 AND x.predicted = 1) AS fp,
    count(x.label) FILTER (WHERE x.label = 1 AND x.predicted = 0) AS fn
  FROM names n LEFT JOIN pred x ON x.split = n.split GROUP BY n.split)
SELECT split, (SELECT threshold FROM best) AS threshold,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

_TEST_COUNTS = """
tc AS (
  SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn
  FROM pred WHERE split = 'test')
"""

GEOMETRIC_MEAN_SQL = f"""
WITH {_SCORED}, {_TEST_COUNTS}
SELECT (SELECT threshold FROM best) AS threshold,
  sqrt((CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END)
     * (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END)) AS g_mean
FROM tc
"""

IMBALANCED_REPORT_SQL = f"""
WITH {_SCORED}, {_TEST_COUNTS},
per AS (
  SELECT '1' AS class,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pre,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS spe, tp + fn AS sup FROM tc
  UNION ALL
  SELECT '0',
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tn + fp FROM tc),
full_rows AS (
  SELECT class, pre, rec, spe,
    CASE WHEN pre + rec > 0 THEN 2 * pre * rec / (pre + rec) ELSE 0 END AS f1,
    sqrt(rec * spe) AS geo, (1 + 0.1 * (rec - spe)) * rec * spe AS iba, sup
  FROM per)
SELECT * FROM full_rows
UNION ALL
SELECT 'avg / total',
  CASE WHEN sum(sup) > 0 THEN sum(pre * sup) / sum(sup) ELSE 0 END,
  CASE WHEN sum(sup) > 0 THEN sum(rec * sup) / sum(sup) ELSE 0 END,
  CASE WHEN sum(sup) > 0 THEN sum(spe * sup) / sum(sup) ELSE 0 END,
  CASE WHEN sum(sup) > 0 THEN sum(f1 * sup) / sum(sup) ELSE 0 END,
  CASE WHEN sum(sup) > 0 THEN sum(geo * sup) / sum(sup) ELSE 0 END,
  CASE WHEN sum(sup) > 0 THEN sum(iba * sup) / sum(sup) ELSE 0 END,
  CAST(sum(sup) AS BIGINT)
FROM full_rows
"""

ROC_CURVE_SQL = f"""
WITH {_SCORED},
tot AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM val),
scores AS (SELECT DISTINCT score FROM val)
SELECT NULL::DOUBLE AS threshold, CASE WHEN n0 > 0 THEN 0.0 END::DOUBLE AS fpr, CASE WHEN n1 > 0 THEN 0.0 END::DOUBLE AS tpr
FROM tot
UNION ALL
SELECT s.score,
  CASE WHEN t.n0 > 0 THEN (SELECT count(*) FROM val v WHERE v.label = 0 AND v.score >= s.score) / t.n0 END,
  CASE WHEN t.n1 > 0 THEN (SELECT count(*) FROM val v WHERE v.label = 1 AND v.score >= s.score) / t.n1 END
FROM scores s, tot t
"""

ROC_AUC_SQL = f"""
WITH {_SCORED},
pos AS (SELECT score FROM val WHERE label = 1),
neg AS (SELECT score FROM val WHERE label = 0),
pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM pos p, neg n)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
  THEN wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END::DOUBLE AS auc
FROM pairs
"""

LOG_LOSS_ACCURACY_SQL = f"""
WITH {_SCORED},
c AS (SELECT label, least(greatest(score, 1e-7), 1 - 1e-7) AS p, score FROM val)
SELECT avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss,
  avg(CASE WHEN CAST(score > 0.5 AS INTEGER) = label THEN 1 ELSE 0 END)::DOUBLE AS accuracy
FROM c
"""

CONFUSION_CSV_EXPORT_SQL = f"""
WITH {_SCORED} SELECT threshold, tn AS TN, fp AS FP, fn AS FN, tp AS TP FROM sweep WHERE threshold > 0
"""

HOLDOUT_REPORT_SQL = f"""
WITH {_SCORED}, {_TEST_COUNTS},
pos AS (SELECT score FROM val WHERE label = 1),
neg AS (SELECT score FROM val WHERE label = 0),
auc AS (
  SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
    sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
      / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END::DOUBLE AS val_auc
  FROM pos p, neg n)
SELECT b.threshold, b.f1 AS val_f1, a.val_auc,
  sqrt((CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END)
     * (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END)) AS test_g_mean,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS test_precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS test_recall,
  (SELECT count(*) FROM scored WHERE split = 'validation') AS val_rows,
  (SELECT count(*) FROM scored WHERE split = 'test') AS test_rows,
  (SELECT count(*) FROM scored WHERE split = 'validation' AND label = 1) AS val_positives,
  (SELECT count(*) FROM scored WHERE split = 'test' AND label = 1) AS test_positives
FROM best b, auc a, tc
"""
