-- NULL, type-error and out-of-bounds rates per feature on both sides, thresholds from baseline rates plus 0.5.
WITH __COMPLETE__,
judged AS (SELECT 'production' AS w, * FROM prod),
__RATES__
SELECT b.f AS feature_name, b.t AS data_type, b.m AS metric_name, b.r AS baseline_value, p.r AS target_value,
       b.r + 0.5 AS threshold_value, p.r > b.r + 0.5 AS breached, CAST(b.n AS BIGINT) AS baseline_count,
       CAST(p.n AS BIGINT) AS target_count
FROM rates b JOIN rates p ON p.f = b.f AND p.m = b.m AND b.w = 'baseline' AND p.w = 'production'
