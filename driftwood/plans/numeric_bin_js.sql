-- Jensen-Shannon distance of each numerical feature over ceil(log2(min(n_base, n_prod)) + 1) shared equal-width bins.
WITH __COMPLETE__,
nums AS (SELECT nl.* FROM nl JOIN kinds k ON k.f = nl.f AND k.t = 'numerical'),
edges AS (SELECT f, min(x) AS mn, max(x) AS mx, count(*) FILTER (WHERE side = 0) AS nb,
                 count(*) FILTER (WHERE side = 1) AS np FROM nums GROUP BY f),
e AS (SELECT f, nb, np,
             CASE WHEN mn = mx THEN mn - CASE WHEN mn = 0 THEN 0.005 ELSE abs(mn * 0.005) END ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + CASE WHEN mn = 0 THEN 0.005 ELSE abs(mn * 0.005) END ELSE mx END AS hi,
             CASE WHEN mn = mx THEN 1 ELSE greatest(1, CAST(ceil(log2(greatest(least(nb, np), 1)) + 1) AS INTEGER)) END AS k
      FROM edges),
binned AS (SELECT n.f, n.side, least(greatest(CAST(floor((n.x - e.lo) * e.k / (e.hi - e.lo)) AS INTEGER), 0), e.k - 1) AS bin
           FROM nums n JOIN e USING (f)),
grid AS (SELECT f, unnest(range(k)) AS bin, nb, np FROM e),
c AS (SELECT g.f, g.bin, g.nb, g.np, count(b.side) FILTER (WHERE b.side = 0) AS cb, count(b.side) FILTER (WHERE b.side = 1) AS cp
      FROM grid g LEFT JOIN binned b ON b.f = g.f AND b.bin = g.bin GROUP BY g.f, g.bin, g.nb, g.np),
sh AS (SELECT f, cb / nb AS ps, cp / np AS qs, nb, np FROM c)
SELECT f AS feature_name, 'JensenShannonDistance' AS metric_name,
       sqrt(greatest(0, sum(0.5 * (CASE WHEN ps > 0 THEN ps * log2(ps / ((ps + qs) / 2)) ELSE 0 END
                               + CASE WHEN qs > 0 THEN qs * log2(qs / ((ps + qs) / 2)) ELSE 0 END)))) AS metric_value,
       CAST(any_value(nb) AS BIGINT) AS baseline_count, CAST(any_value(np) AS BIGINT) AS target_count
FROM sh GROUP BY f
