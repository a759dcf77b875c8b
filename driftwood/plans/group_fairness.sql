-- Accuracy, error and selection rate per country group (20 largest listed) with difference and ratio over groups.
WITH inputs AS (__INPUTS__), preds AS (__PREDICTIONS__), __LABELLED__,
rows AS (SELECT coalesce(i.country, '<null>') AS g, coalesce(p.predicted_label = l.actual_label, false) AS ok,
                coalesce(p.predicted_label = 'approve', false) AS sel
         FROM inputs i JOIN preds p USING (correlation_key) JOIN latest_label l USING (correlation_key)),
grp AS (SELECT g, count(*) AS n, avg(ok::INT) AS accuracy, avg(sel::INT) AS selection_rate FROM rows GROUP BY g),
r AS (SELECT *, 1 - accuracy AS error_rate FROM grp),
top AS (SELECT * FROM r ORDER BY n DESC, g LIMIT 20),
s AS (SELECT max(accuracy) AS amax, min(accuracy) AS amin, max(error_rate) AS emax, min(error_rate) AS emin,
             max(selection_rate) AS smax, min(selection_rate) AS smin FROM r)
SELECT g AS scope, 'n' AS metric_name, CAST(n AS DOUBLE) AS metric_value FROM top
UNION ALL SELECT g, 'accuracy', accuracy FROM top UNION ALL SELECT g, 'error_rate', error_rate FROM top
UNION ALL SELECT g, 'selection_rate', selection_rate FROM top
UNION ALL SELECT 'difference', 'accuracy', amax - amin FROM s UNION ALL SELECT 'difference', 'error_rate', emax - emin FROM s
UNION ALL SELECT 'difference', 'selection_rate', smax - smin FROM s
UNION ALL SELECT 'ratio', 'accuracy', CASE WHEN amax <> 0 THEN amin / amax END FROM s
UNION ALL SELECT 'ratio', 'error_rate', CASE WHEN emax <> 0 THEN emin / emax END FROM s
UNION ALL SELECT 'ratio', 'selection_rate', CASE WHEN smax <> 0 THEN smin / smax END FROM s
