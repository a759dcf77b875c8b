-- Zero-filled counts of the latest parsable judge rating 1 to 5 per metric.
WITH latest AS (
    SELECT trace_id, metric, reply FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id, metric ORDER BY judged_at DESC, reply DESC) AS rn
        FROM judge_replies) WHERE rn = 1
), rated AS (
    SELECT trace_id, metric,
           CASE WHEN strpos(reply, '# Result') > 0
                THEN TRY_CAST(regexp_extract(string_split(reply, '# Result')[-1], '([+-]?\d+)', 1) AS INTEGER) END AS rating
    FROM latest
), kept AS (SELECT * FROM rated WHERE rating BETWEEN 1 AND 5),
grid AS (SELECT m.metric, r.rating FROM (SELECT DISTINCT metric FROM kept) m, (SELECT unnest([1,2,3,4,5]) AS rating) r)
SELECT g.metric, CAST(g.rating AS INTEGER) AS rating,
       CAST(count(k.trace_id) AS BIGINT) AS count
FROM grid g LEFT JOIN kept k ON k.metric = g.metric AND k.rating = g.rating
GROUP BY g.metric, g.rating
