-- Population stability index per feature with add-one shares over shared bins or the union of categories.
WITH __COMPLETE__,
nums AS (SELECT nl.* FROM nl JOIN kinds k ON k.f = nl.f AND k.t = 'numerical'),
edges AS (SELECT f, min(x) AS mn, max(x) AS mx, count(*) FILTER (WHERE side = 0) AS nb,
                 count(*) FILTER (WHERE side = 1) AS np FROM nums GROUP BY f),
e AS (SELECT f,
             CASE WHEN mn = mx THEN mn - CASE WHEN mn = 0 THEN 0.005 ELSE abs(mn * 0.005) END ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + CASE WHEN mn = 0 THEN 0.005 ELSE abs(mn * 0.005) END ELSE mx END AS hi,
             CASE WHEN mn = mx THEN 1 ELSE greatest(1, CAST(ceil(log2(greatest(least(nb, np), 1)) + 1) AS INTEGER)) END AS k
      FROM edges),
binned AS (SELECT n.f, n.side, CAST(least(greatest(CAST(floor((n.x - e.lo) * e.k / (e.hi - e.lo)) AS INTEGER), 0), e.k - 1) AS VARCHAR) AS cell
           FROM nums n JOIN e USING (f)),
grid AS (SELECT f, CAST(unnest(range(k)) AS VARCHAR) AS cell FROM e),
ncells AS (SELECT g.f, g.cell, count(b.side) FILTER (WHERE b.side = 0) AS cb, count(b.side) FILTER (WHERE b.side = 1) AS cp
           FROM grid g LEFT JOIN binned b ON b.f = g.f AND b.cell = g.cell GROUP BY g.f, g.cell),
cats AS (SELECT cl.* FROM cl JOIN kinds k ON k.f = cl.f AND k.t = 'categorical'),
ccells AS (SELECT f, v AS cell, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cp
           FROM cats GROUP BY f, v),
cells AS (SELECT * FROM ncells UNION ALL SELECT * FROM ccells),
t AS (SELECT f, sum(cb) AS nb, sum(cp) AS np, count(*) AS k FROM cells GROUP BY f),
s AS (SELECT c.f, (c.cb + 1.0) / (t.nb + t.k) AS ps, (c.cp + 1.0) / (t.np + t.k) AS qs, t.nb, t.np FROM cells c JOIN t USING (f))
SELECT f AS feature_name, 'PopulationStabilityIndex' AS metric_name, sum((qs - ps) * ln(qs / ps)) AS metric_value,
       CAST(any_value(nb) AS BIGINT) AS baseline_count, CAST(any_value(np) AS BIGINT) AS target_count
FROM s GROUP BY f
