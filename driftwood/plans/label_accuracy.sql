-- Accuracy and unweighted mean per-class precision and recall of predictions against their latest label.
WITH preds AS (__PREDICTIONS__),
gt AS (SELECT DISTINCT * FROM ground_truth),
latest AS (
    SELECT correlation_key, actual_label FROM (
        SELECT *, row_number() OVER (PARTITION BY correlation_key
                                     ORDER BY labelled_at DESC, actual_label DESC NULLS LAST) AS rn FROM gt)
    WHERE rn = 1 AND actual_label IS NOT NULL
), pairs AS (SELECT l.actual_label AS a, p.predicted_label AS p FROM preds p JOIN latest l USING (correlation_key)),
classes AS (SELECT a AS c FROM pairs UNION SELECT p FROM pairs),
per AS (
    SELECT c, (SELECT count(*) FROM pairs WHERE a = c AND p = c) AS tp,
           (SELECT count(*) FROM pairs WHERE p = c) AS np, (SELECT count(*) FROM pairs WHERE a = c) AS na FROM classes
), n AS (SELECT count(*) AS n, count(*) FILTER (WHERE a = p) AS hit FROM pairs)
SELECT 'Accuracy' AS metric_name, hit / n AS metric_value, CAST(NULL AS DOUBLE) AS threshold_value,
       CAST(NULL AS BOOLEAN) AS breached, CAST(n AS BIGINT) AS n_pairs FROM n
UNION ALL
SELECT 'Precision', (SELECT avg(CASE WHEN np > 0 THEN tp / np ELSE 0 END) FROM per), NULL, NULL, CAST(n AS BIGINT) FROM n
UNION ALL
SELECT 'Recall', (SELECT avg(CASE WHEN na > 0 THEN tp / na ELSE 0 END) FROM per), NULL, NULL, CAST(n AS BIGINT) FROM n
