-- Population and accuracy of the channel cohorts (top 3 values and other) and txn_amount quartile cohorts.
WITH inputs AS (__INPUTS__), preds AS (__PREDICTIONS__), __LABELLED__,
rows AS (SELECT i.channel, i.txn_amount, coalesce(p.predicted_label = l.actual_label, false)::INT AS ok
         FROM inputs i JOIN preds p USING (correlation_key) JOIN latest_label l USING (correlation_key)),
topc AS (SELECT channel FROM rows WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 3),
q AS (SELECT quantile_cont(txn_amount, 0.25) AS q1, quantile_cont(txn_amount, 0.5) AS q2, quantile_cont(txn_amount, 0.75) AS q3
      FROM rows WHERE txn_amount IS NOT NULL),
tagged AS (
    SELECT 'channel' AS f, CASE WHEN channel IN (SELECT channel FROM topc) THEN channel ELSE 'other' END AS cohort, ok FROM rows
    UNION ALL SELECT 'channel', 'all', ok FROM rows
    UNION ALL SELECT 'txn_amount', CASE WHEN txn_amount IS NULL THEN 'missing' WHEN txn_amount <= q1 THEN 'Q1'
                                        WHEN txn_amount <= q2 THEN 'Q2' WHEN txn_amount <= q3 THEN 'Q3' ELSE 'Q4' END, ok
    FROM rows, q
    UNION ALL SELECT 'txn_amount', 'all', ok FROM rows
)
SELECT f AS feature_name, cohort, CAST(count(*) AS BIGINT) AS n, avg(ok) AS accuracy FROM tagged GROUP BY f, cohort
