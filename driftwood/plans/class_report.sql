-- Per-class, macro, weighted and micro precision, recall and F1 with support, and overall accuracy.
WITH preds AS (__PREDICTIONS__), __LABELLED__,
pairs AS (SELECT l.actual_label AS a, p.predicted_label AS p FROM preds p JOIN latest_label l USING (correlation_key)),
classes AS (SELECT a AS c FROM pairs UNION SELECT p FROM pairs),
per AS (SELECT c, (SELECT count(*) FROM pairs WHERE a = c AND p = c) AS tp, (SELECT count(*) FROM pairs WHERE p = c) AS np,
               (SELECT count(*) FROM pairs WHERE a = c) AS na FROM classes),
m AS (SELECT c, tp, np, na, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS pr, CASE WHEN na > 0 THEN tp / na ELSE 0 END AS rc FROM per),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM m),
agg AS (SELECT avg(pr) AS mp, avg(rc) AS mr, avg(f1) AS mf, sum(pr * na) / sum(na) AS wp, sum(rc * na) / sum(na) AS wr,
               sum(f1 * na) / sum(na) AS wf, sum(tp) AS tp, sum(np) AS np, sum(na) AS na FROM f),
micro AS (SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS ip, CASE WHEN na > 0 THEN tp / na ELSE 0 END AS ir FROM agg)
SELECT c AS scope, 'precision' AS metric_name, CAST(pr AS DOUBLE) AS metric_value FROM f
UNION ALL SELECT c, 'recall', rc FROM f UNION ALL SELECT c, 'f1', f1 FROM f UNION ALL SELECT c, 'support', na FROM f
UNION ALL SELECT 'macro', 'precision', mp FROM micro UNION ALL SELECT 'macro', 'recall', mr FROM micro
UNION ALL SELECT 'macro', 'f1', mf FROM micro UNION ALL SELECT 'macro', 'support', na FROM micro
UNION ALL SELECT 'weighted', 'precision', wp FROM micro UNION ALL SELECT 'weighted', 'recall', wr FROM micro
UNION ALL SELECT 'weighted', 'f1', wf FROM micro UNION ALL SELECT 'weighted', 'support', na FROM micro
UNION ALL SELECT 'micro', 'precision', ip FROM micro UNION ALL SELECT 'micro', 'recall', ir FROM micro
UNION ALL SELECT 'micro', 'f1', CASE WHEN ip + ir > 0 THEN 2 * ip * ir / (ip + ir) ELSE 0 END FROM micro
UNION ALL SELECT 'micro', 'support', na FROM micro
UNION ALL SELECT 'overall', 'accuracy', CASE WHEN na > 0 THEN tp / na END FROM micro
