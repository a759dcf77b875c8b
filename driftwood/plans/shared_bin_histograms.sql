-- Baseline and production histograms per feature: shared equal-width bins, or value counts with an Other row.
WITH prod AS (__INPUTS__),
b AS (SELECT * FROM baseline_rows WHERE txn_amount IS NOT NULL AND customer_age IS NOT NULL AND tenure_days IS NOT NULL
      AND channel IS NOT NULL AND country IS NOT NULL AND is_new_customer IS NOT NULL AND device_score IS NOT NULL),
nb AS (SELECT count(*) AS n, count(DISTINCT customer_age) AS d_age, count(DISTINCT tenure_days) AS d_ten FROM b),
kinds AS (
    SELECT 'txn_amount' AS f, 'numerical' AS t UNION ALL SELECT 'device_score', 'numerical'
    UNION ALL SELECT 'customer_age', CASE WHEN d_age / n < 0.05 THEN 'categorical' ELSE 'numerical' END FROM nb
    UNION ALL SELECT 'tenure_days', CASE WHEN d_ten / n < 0.05 THEN 'categorical' ELSE 'numerical' END FROM nb
    UNION ALL SELECT 'channel', 'categorical' UNION ALL SELECT 'country', 'categorical'
    UNION ALL SELECT 'is_new_customer', 'categorical'
),
sides AS (SELECT 'baseline' AS side, txn_amount, customer_age, tenure_days, channel, country, is_new_customer, device_score FROM baseline_rows
          UNION ALL SELECT 'production', txn_amount, customer_age, tenure_days, channel, country, is_new_customer, device_score FROM prod),
lng AS (SELECT side, 'txn_amount' AS f, txn_amount AS x, CAST(txn_amount AS VARCHAR) AS v FROM sides
        UNION ALL SELECT side, 'device_score', device_score, CAST(device_score AS VARCHAR) FROM sides
        UNION ALL SELECT side, 'customer_age', customer_age, CAST(customer_age AS VARCHAR) FROM sides
        UNION ALL SELECT side, 'tenure_days', tenure_days, CAST(tenure_days AS VARCHAR) FROM sides
        UNION ALL SELECT side, 'channel', NULL, channel FROM sides
        UNION ALL SELECT side, 'country', NULL, country FROM sides
        UNION ALL SELECT side, 'is_new_customer', NULL, CAST(is_new_customer AS VARCHAR) FROM sides),
nums AS (SELECT l.* FROM lng l JOIN kinds k ON k.f = l.f AND k.t = 'numerical' WHERE l.x IS NOT NULL),
edges AS (SELECT f, min(x) AS mn, max(x) AS mx, count(*) FILTER (WHERE side = 'baseline') AS nb,
                 count(*) FILTER (WHERE side = 'production') AS np FROM nums GROUP BY f),
e AS (SELECT f,
             CASE WHEN mn = mx THEN mn - CASE WHEN mn = 0 THEN 0.005 ELSE abs(mn * 0.005) END ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + CASE WHEN mn = 0 THEN 0.005 ELSE abs(mn * 0.005) END ELSE mx END AS hi,
             CASE WHEN mn = mx THEN 1 ELSE greatest(1, CAST(ceil(log2(greatest(least(nb, np), 1)) + 1) AS INTEGER)) END AS k
      FROM edges),
binned AS (SELECT n.f, n.side, least(greatest(CAST(floor((n.x - e.lo) * e.k / (e.hi - e.lo)) AS INTEGER), 0), e.k - 1) AS bin
           FROM nums n JOIN e USING (f)),
grid AS (SELECT f, s.side, unnest(range(k)) AS bin, lo, hi, k FROM e, (VALUES ('baseline'), ('production')) s(side)),
nh AS (SELECT g.side, g.f AS feature_name, 'numerical' AS data_type, CAST(g.bin AS VARCHAR) AS feature_bucket,
              round(g.lo + g.bin * (g.hi - g.lo) / g.k, 2) AS lower_bound,
              round(CASE WHEN g.bin = g.k - 1 THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / g.k END, 2) AS upper_bound,
              CAST(count(b.bin) AS BIGINT) AS bucket_count
       FROM grid g LEFT JOIN binned b ON b.f = g.f AND b.side = g.side AND b.bin = g.bin
       GROUP BY g.side, g.f, g.bin, g.lo, g.hi, g.k),
cats AS (SELECT l.side, l.f, l.v, count(*) AS c FROM lng l JOIN kinds k ON k.f = l.f AND k.t = 'categorical'
         WHERE l.v IS NOT NULL GROUP BY l.side, l.f, l.v),
cr AS (SELECT *, row_number() OVER (PARTITION BY side, f ORDER BY c DESC, v) AS r, count(*) OVER (PARTITION BY side, f) AS nv,
              sum(c) OVER (PARTITION BY side, f) AS total FROM cats),
ch AS (SELECT side, f AS feature_name, 'categorical' AS data_type, v AS feature_bucket, CAST(NULL AS DOUBLE) AS lower_bound,
              CAST(NULL AS DOUBLE) AS upper_bound, CAST(c AS BIGINT) AS bucket_count FROM cr WHERE nv <= 100 OR r <= 100
       UNION ALL
       SELECT side, f, 'categorical', 'Other', NULL, NULL, CAST(any_value(total) - sum(c) FILTER (WHERE r <= 100) AS BIGINT)
       FROM cr WHERE nv > 100 GROUP BY side, f)
SELECT * FROM nh UNION ALL SELECT * FROM ch
