-- Per deployment source with at least 100 complete records: the default drift measure of each feature against the
-- whole baseline (the baseline is compared with every source separately).
WITH __COMPLETE__,
srcs AS (SELECT source FROM p GROUP BY source HAVING count(*) >= 100),
pn AS (SELECT p.source, 'txn_amount' AS f, txn_amount AS x FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'device_score', device_score FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'customer_age', customer_age FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'tenure_days', tenure_days FROM p JOIN srcs USING (source)),
pc AS (SELECT p.source, 'channel' AS f, channel AS v FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'country', country FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'is_new_customer', CAST(is_new_customer AS VARCHAR) FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'customer_age', CAST(customer_age AS VARCHAR) FROM p JOIN srcs USING (source)
       UNION ALL SELECT p.source, 'tenure_days', CAST(tenure_days AS VARCHAR) FROM p JOIN srcs USING (source)),
bnum AS (SELECT f, x FROM nl WHERE side = 0),
bcat AS (SELECT f, v FROM cl WHERE side = 0),
un AS (SELECT s.source, b.f, b.x, 0 AS side FROM srcs s, bnum b UNION ALL SELECT source, f, x, 1 FROM pn),
counts AS (SELECT source, f, x, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp
           FROM un GROUP BY source, f, x),
tot AS (SELECT source, f, sum(cb) AS nb, sum(cp) AS np FROM counts GROUP BY source, f),
cdf AS (SELECT c.source, c.f, c.x, lead(c.x) OVER (PARTITION BY c.source, c.f ORDER BY c.x) AS nx,
               sum(cb) OVER (PARTITION BY c.source, c.f ORDER BY c.x) / t.nb AS fb,
               sum(cp) OVER (PARTITION BY c.source, c.f ORDER BY c.x) / t.np AS fp, t.np
        FROM counts c JOIN tot t USING (source, f)),
sd AS (SELECT f, stddev_samp(x) AS sd FROM bnum GROUP BY f),
num AS (SELECT source, f, 'NormalizedWassersteinDistance' AS m,
               sum(CASE WHEN nx IS NOT NULL THEN abs(fb - fp) * (nx - x) ELSE 0 END) / greatest(coalesce(any_value(sd), 0), 0.001) AS v,
               any_value(np) AS np FROM cdf JOIN sd USING (f) GROUP BY source, f),
cu AS (SELECT s.source, b.f, b.v, 0 AS side FROM srcs s, bcat b UNION ALL SELECT source, f, v, 1 FROM pc),
cc AS (SELECT source, f, v, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp FROM cu GROUP BY source, f, v),
ct AS (SELECT source, f, sum(cb) AS nb, sum(cp) AS np FROM cc GROUP BY source, f),
sh AS (SELECT cc.source, cc.f, cb / nb AS ps, cp / np AS qs, np FROM cc JOIN ct USING (source, f)),
js AS (SELECT source, f, 'JensenShannonDistance' AS m,
              sqrt(greatest(0, sum(0.5 * (CASE WHEN ps > 0 THEN ps * log2(ps / ((ps + qs) / 2)) ELSE 0 END
                                      + CASE WHEN qs > 0 THEN qs * log2(qs / ((ps + qs) / 2)) ELSE 0 END)))) AS v,
              any_value(np) AS np FROM sh GROUP BY source, f),
metric AS (SELECT n.*, 'numerical' AS t FROM num n UNION ALL SELECT j.*, 'categorical' FROM js j)
SELECT m.source, m.f AS feature_name, m.m AS metric_name, m.v AS metric_value, m.v > 0.5 AS breached,
       CAST(m.np AS BIGINT) AS target_count
FROM metric m JOIN kinds k ON k.f = m.f AND k.t = m.t
