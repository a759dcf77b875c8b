-- Population and accuracy of three named cohorts of labelled production records.
WITH inputs AS (__INPUTS__), preds AS (__PREDICTIONS__), __LABELLED__,
rows AS (SELECT i.*, coalesce(p.predicted_label = l.actual_label, false)::INT AS ok
         FROM inputs i JOIN preds p USING (correlation_key) JOIN latest_label l USING (correlation_key)),
members AS (
    SELECT 'young_online' AS cohort, customer_age < 30 AND channel IN ('web', 'app') AS m, ok FROM rows
    UNION ALL SELECT 'large_abroad', txn_amount > 100 AND country IS DISTINCT FROM 'US', ok FROM rows
    UNION ALL SELECT 'mid_tenure', tenure_days BETWEEN 365 AND 1095, ok FROM rows
)
SELECT cohort, count(*) FILTER (WHERE m) AS n, count(*) FILTER (WHERE m) / count(*) AS population,
       avg(ok) FILTER (WHERE m) AS accuracy FROM members GROUP BY cohort
