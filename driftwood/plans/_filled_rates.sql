sides AS (
    SELECT 'baseline' AS w, txn_amount, customer_age, tenure_days, channel, country, is_new_customer, device_score FROM baseline_rows
    UNION ALL
    SELECT w, txn_amount, customer_age, tenure_days, channel, country, is_new_customer, device_score FROM judged
),
lng AS (
    SELECT w, 'txn_amount' AS f, txn_amount AS x, CAST(txn_amount AS VARCHAR) AS v FROM sides
    UNION ALL SELECT w, 'customer_age', customer_age, CAST(customer_age AS VARCHAR) FROM sides
    UNION ALL SELECT w, 'tenure_days', tenure_days, CAST(tenure_days AS VARCHAR) FROM sides
    UNION ALL SELECT w, 'device_score', device_score, CAST(device_score AS VARCHAR) FROM sides
    UNION ALL SELECT w, 'channel', NULL, channel FROM sides
    UNION ALL SELECT w, 'country', NULL, country FROM sides
    UNION ALL SELECT w, 'is_new_customer', NULL, CAST(is_new_customer AS VARCHAR) FROM sides
),
bounds AS (SELECT f, min(x) AS mn, max(x) AS mx FROM lng WHERE w = 'baseline' GROUP BY f),
domain AS (SELECT DISTINCT f, v FROM lng WHERE w = 'baseline' AND v IS NOT NULL),
freq AS (SELECT w, f, v, x, count(*) AS c FROM lng WHERE v IS NOT NULL GROUP BY w, f, v, x),
modes AS (SELECT w, f, v AS mode, c AS most FROM freq
          QUALIFY row_number() OVER (PARTITION BY w, f ORDER BY c DESC, x NULLS FIRST, v) = 1),
medians AS (SELECT w, f, quantile_disc(x, 0.5) AS med FROM lng WHERE x IS NOT NULL GROUP BY w, f),
nulls AS (SELECT w, f, count(*) AS n, count(*) FILTER (WHERE v IS NULL) AS nulls FROM lng GROUP BY w, f),
filled AS (
    SELECT l.w, l.f, k.t, n.n, n.nulls,
           CASE WHEN k.t = 'numerical' THEN coalesce(l.x, e.med) END AS x,
           CASE WHEN k.t = 'categorical' THEN coalesce(l.v, CASE WHEN m.most >= n.nulls THEN m.mode END) END AS v
    FROM lng l JOIN kinds k USING (f) JOIN nulls n USING (w, f) LEFT JOIN medians e USING (w, f) LEFT JOIN modes m USING (w, f)
),
per AS (
    SELECT i.w, i.f, i.t, any_value(i.n) AS n, any_value(i.nulls) AS nulls,
           count(*) FILTER (WHERE i.x IS NULL AND i.v IS NULL) AS untyped,
           count(*) FILTER (WHERE i.x < b.mn OR i.x > b.mx OR (i.v IS NOT NULL AND d.v IS NULL)) AS oob
    FROM filled i JOIN bounds b USING (f) LEFT JOIN domain d ON d.f = i.f AND d.v = i.v GROUP BY i.w, i.f, i.t
),
rates AS (
    SELECT w, f, t, n, 'NullValueRate' AS m, round(nulls / n, 5) AS r FROM per
    UNION ALL SELECT w, f, t, n, 'DataTypeErrorRate', round(untyped / n, 5) FROM per
    UNION ALL SELECT w, f, t, n, 'OutOfBoundsRate', round(oob / n, 5) FROM per
)
