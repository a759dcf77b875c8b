-- Quality rates per feature of each hourly folder, with the change since the folder before it.
WITH __COMPLETE__,
landed AS (SELECT DISTINCT coalesce(correlationid, xrequestid) AS correlationid, folder FROM input_logs),
judged AS (SELECT folder AS w, prod.* FROM prod JOIN landed USING (correlationid)),
__RATES__
SELECT strptime(p.w, '%Y/%m/%d/%H') AS window_start, p.f AS feature_name, p.m AS metric_name, p.r AS metric_value,
       b.r + 0.5 AS threshold_value, p.r > b.r + 0.5 AS breached,
       p.r - lag(p.r) OVER (PARTITION BY p.f, p.m ORDER BY p.w) AS change, CAST(p.n AS BIGINT) AS target_count
FROM rates p JOIN rates b ON p.f = b.f AND p.m = b.m AND b.w = 'baseline' AND p.w <> 'baseline'
