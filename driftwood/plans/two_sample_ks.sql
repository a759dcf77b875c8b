-- Kolmogorov-Smirnov statistic and asymptotic p-value per numerical feature.
WITH __COMPLETE__,
nums AS (SELECT nl.* FROM nl JOIN kinds k ON k.f = nl.f AND k.t = 'numerical'),
counts AS (SELECT f, x, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp
           FROM nums GROUP BY f, x),
tot AS (SELECT f, sum(cb) AS nb, sum(cp) AS np FROM counts GROUP BY f),
cdf AS (SELECT c.f, abs(sum(cb) OVER (PARTITION BY c.f ORDER BY c.x) / t.nb
                        - sum(cp) OVER (PARTITION BY c.f ORDER BY c.x) / t.np) AS gap, t.nb, t.np
        FROM counts c JOIN tot t USING (f)),
d AS (SELECT f, max(gap) AS stat, any_value(nb) AS nb, any_value(np) AS np FROM cdf GROUP BY f),
tt AS (SELECT f, stat, nb, np, stat * sqrt(nb * np / (nb + np)) AS t FROM d),
series AS (SELECT f, 2 * sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * t * t)) AS s
           FROM tt, range(1, 201) r(j) GROUP BY f)
SELECT tt.f AS feature_name, 'TwoSampleKolmogorovSmirnovTest' AS metric_name,
       CASE WHEN stat = 0 OR t < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0, s)) END AS metric_value,
       CAST(nb AS BIGINT) AS baseline_count, CAST(np AS BIGINT) AS target_count, stat AS statistic
FROM tt JOIN series USING (f)
