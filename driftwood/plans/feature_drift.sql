-- Per feature: normalised Wasserstein distance (numerical) or Jensen-Shannon distance (categorical) between the
-- complete baseline rows and the complete production records, threshold 0.5.
WITH __COMPLETE__,
counts AS (SELECT f, x, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp
           FROM nl GROUP BY f, x),
tot AS (SELECT f, sum(cb) AS nb, sum(cp) AS np FROM counts GROUP BY f),
cdf AS (SELECT c.f, c.x, lead(c.x) OVER (PARTITION BY c.f ORDER BY c.x) AS nx,
               sum(cb) OVER (PARTITION BY c.f ORDER BY c.x) / t.nb AS fb,
               sum(cp) OVER (PARTITION BY c.f ORDER BY c.x) / t.np AS fp, t.nb, t.np
        FROM counts c JOIN tot t USING (f)),
area AS (SELECT f, sum(CASE WHEN nx IS NOT NULL THEN abs(fb - fp) * (nx - x) ELSE 0 END) AS a,
                any_value(nb) AS nb, any_value(np) AS np FROM cdf GROUP BY f),
sd AS (SELECT f, stddev_samp(x) AS sd FROM nl WHERE side = 0 GROUP BY f),
num AS (SELECT f, 'NormalizedWassersteinDistance' AS m, a / greatest(coalesce(sd, 0), 0.001) AS v, nb, np
        FROM area JOIN sd USING (f)),
cc AS (SELECT f, v, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp FROM cl GROUP BY f, v),
ctot AS (SELECT f, sum(cb) AS nb, sum(cp) AS np FROM cc GROUP BY f),
sh AS (SELECT cc.f, cb / nb AS ps, cp / np AS qs, nb, np FROM cc JOIN ctot USING (f)),
js AS (SELECT f, 'JensenShannonDistance' AS m,
              sqrt(greatest(0, sum(0.5 * (CASE WHEN ps > 0 THEN ps * log2(ps / ((ps + qs) / 2)) ELSE 0 END
                                      + CASE WHEN qs > 0 THEN qs * log2(qs / ((ps + qs) / 2)) ELSE 0 END)))) AS v,
              any_value(nb) AS nb, any_value(np) AS np FROM sh GROUP BY f),
metric AS (SELECT n.*, 'numerical' AS t FROM num n UNION ALL SELECT j.*, 'categorical' FROM js j)
SELECT m.f AS feature_name, m.t AS data_type, m.m AS metric_name, m.v AS metric_value, 0.5 AS threshold_value,
       m.v > 0.5 AS breached, CAST(m.nb AS BIGINT) AS baseline_count, CAST(m.np AS BIGINT) AS target_count
FROM metric m JOIN kinds k ON k.f = m.f AND k.t = m.t
