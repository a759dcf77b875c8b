-- Predictions per day, how many have a label, and the share of these that the label confirms.
WITH predictions AS (__PREDICTIONS__),
latest AS (SELECT correlation_key, actual_label FROM (
  SELECT *, row_number() OVER (PARTITION BY correlation_key ORDER BY labelled_at DESC, actual_label DESC NULLS LAST) AS n FROM ground_truth)
  WHERE n = 1)
SELECT CAST(time AS DATE) AS day, count(*) AS n_predictions, count(actual_label) AS n_labelled,
       avg(CASE WHEN actual_label IS NOT NULL THEN CAST(coalesce(actual_label = predicted_label, false) AS INTEGER) END) AS accuracy
FROM predictions LEFT JOIN latest USING (correlation_key) GROUP BY ALL
