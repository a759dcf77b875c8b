-- Each prediction record with the latest label known 48 hours after its time.
WITH preds AS (__PREDICTIONS__),
gt AS (SELECT DISTINCT correlation_key, actual_label, labelled_at FROM ground_truth),
obs AS (SELECT correlation_key, time + INTERVAL 48 HOURS AS observed_at, predicted_label FROM preds),
cand AS (
    SELECT o.correlation_key, o.observed_at, g.actual_label, g.labelled_at,
           row_number() OVER (PARTITION BY o.correlation_key, o.observed_at
                              ORDER BY g.labelled_at DESC, g.actual_label DESC NULLS LAST) AS rn
    FROM obs o JOIN gt g ON g.correlation_key = o.correlation_key AND g.labelled_at <= o.observed_at
)
SELECT o.correlation_key, o.observed_at, o.predicted_label, c.actual_label, c.labelled_at
FROM obs o LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (correlation_key, observed_at)
