-- Pass rate (rating at least 4) and mean rating per generation-quality metric from the latest parsable replies.
WITH latest AS (
    SELECT trace_id, metric, reply FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id, metric ORDER BY judged_at DESC, reply DESC) AS rn
        FROM judge_replies) WHERE rn = 1
), rated AS (
    SELECT metric, CASE WHEN strpos(reply, '# Result') > 0
                        THEN TRY_CAST(regexp_extract(string_split(reply, '# Result')[-1], '([+-]?\d+)', 1) AS INTEGER) END AS rating
    FROM latest
), kept AS (
    SELECT * FROM rated WHERE rating BETWEEN 1 AND 5
      AND metric IN ('groundedness', 'relevance', 'coherence', 'fluency', 'similarity')
), agg AS (
    SELECT metric, upper(substr(metric, 1, 1)) || substr(metric, 2) AS cap, avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) AS pass,
           avg(rating) AS mean, count(*) AS n FROM kept GROUP BY metric
)
SELECT 'Aggregated' || cap || 'PassRate' AS metric_name, pass AS metric_value, CAST(NULL AS DOUBLE) AS threshold_value,
       CAST(NULL AS BOOLEAN) AS breached, CAST(n AS BIGINT) AS n_rated FROM agg
UNION ALL
SELECT 'Average' || cap || 'Score', mean, CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN), CAST(n AS BIGINT) FROM agg
