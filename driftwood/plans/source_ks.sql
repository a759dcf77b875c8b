-- Kolmogorov-Smirnov test per numerical feature and source; the baseline is compared with every source separately.
WITH drift AS (__SOURCE_DRIFT__), __COMPLETE__,
srcs AS (SELECT source FROM p GROUP BY source HAVING count(*) >= 100),
un AS (SELECT s.source, n.f, n.x, 0 AS side FROM srcs s, nl n WHERE n.side = 0
       UNION ALL SELECT source, u.f, u.x, 1 FROM p JOIN srcs USING (source), LATERAL (
           SELECT 'txn_amount' AS f, p.txn_amount AS x UNION ALL SELECT 'device_score', p.device_score
           UNION ALL SELECT 'customer_age', p.customer_age UNION ALL SELECT 'tenure_days', p.tenure_days) u),
counts AS (SELECT source, f, x, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp
           FROM un JOIN kinds USING (f) WHERE t = 'numerical' GROUP BY source, f, x),
tot AS (SELECT source, f, sum(cb) AS nb, sum(cp) AS np FROM counts GROUP BY source, f),
gaps AS (SELECT c.source, c.f, nb, np, abs(sum(cb) OVER w / nb - sum(cp) OVER w / np) AS gap
         FROM counts c JOIN tot USING (source, f) WINDOW w AS (PARTITION BY c.source, c.f ORDER BY c.x)),
d AS (SELECT source, f, nb, np, max(gap) AS stat, max(gap) * sqrt(nb * np / (nb + np)) AS t FROM gaps GROUP BY source, f, nb, np),
series AS (SELECT source, f, 2 * sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * t * t)) AS s
           FROM d, range(1, 201) r(j) GROUP BY source, f)
SELECT d.source, d.f AS feature_name, stat AS statistic,
       CASE WHEN stat = 0 OR t < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0, s)) END AS p_value,
       drift.metric_value AS default_metric_value, CAST(nb AS BIGINT) AS baseline_count, CAST(np AS BIGINT) AS target_count
FROM d JOIN series USING (source, f) JOIN drift ON drift.source = d.source AND drift.feature_name = d.f
