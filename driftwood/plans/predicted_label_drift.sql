-- Jensen-Shannon distance of the predicted labels against the baseline labels, threshold 0.5.
WITH preds AS (__PREDICTIONS__),
l AS (SELECT 0 AS side, label AS v FROM baseline_rows WHERE label IS NOT NULL
      UNION ALL SELECT 1, predicted_label FROM preds WHERE predicted_label IS NOT NULL),
c AS (SELECT v, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp FROM l GROUP BY v),
t AS (SELECT sum(cb) AS nb, sum(cp) AS np FROM c),
s AS (SELECT cb / nb AS ps, cp / np AS qs, nb, np FROM c, t),
j AS (SELECT sqrt(greatest(0, sum(0.5 * (CASE WHEN ps > 0 THEN ps * log2(ps / ((ps + qs) / 2)) ELSE 0 END
                                        + CASE WHEN qs > 0 THEN qs * log2(qs / ((ps + qs) / 2)) ELSE 0 END)))) AS v,
             any_value(nb) AS nb, any_value(np) AS np FROM s)
SELECT 'predicted_label' AS feature_name, 'JensenShannonDistance' AS metric_name, v AS metric_value, 0.5 AS threshold_value,
       v > 0.5 AS breached, CAST(nb AS BIGINT) AS baseline_count, CAST(np AS BIGINT) AS target_count FROM j
