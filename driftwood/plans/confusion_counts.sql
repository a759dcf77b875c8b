-- Counts of predictions per actual and predicted class against the latest non-NULL label, empty cells included.
WITH preds AS (__PREDICTIONS__),
gt AS (SELECT DISTINCT * FROM ground_truth),
latest AS (
    SELECT correlation_key, actual_label FROM (
        SELECT *, row_number() OVER (PARTITION BY correlation_key
                                     ORDER BY labelled_at DESC, actual_label DESC NULLS LAST) AS rn FROM gt)
    WHERE rn = 1 AND actual_label IS NOT NULL
), pairs AS (
    SELECT l.actual_label, p.predicted_label FROM preds p JOIN latest l USING (correlation_key)
), classes AS (
    SELECT actual_label AS c FROM pairs UNION SELECT predicted_label FROM pairs
)
SELECT a.c AS actual_label, b.c AS predicted_label,
       CAST((SELECT count(*) FROM pairs WHERE pairs.actual_label = a.c AND pairs.predicted_label = b.c) AS BIGINT) AS count
FROM classes a, classes b
