-- Per retrieval index: poorly grounded answers (rating below 4) and how many of them had poorly rated retrieval.
WITH lookups AS (__LOOKUPS__),
__RATINGS__,
pairs AS (SELECT trace_id, max(CASE WHEN metric = 'groundedness' THEN rating END) AS g,
                 max(CASE WHEN metric = 'retrieval' THEN rating END) AS r FROM rating GROUP BY trace_id),
idx AS (SELECT DISTINCT trace_id, index_id FROM lookups WHERE index_id IS NOT NULL),
low AS (SELECT i.index_id, p.r FROM pairs p JOIN idx i USING (trace_id) WHERE p.g < 4 AND p.r IS NOT NULL),
agg AS (SELECT index_id, count(*) AS n_low, count(*) FILTER (WHERE r < 4) AS n_lr FROM low GROUP BY index_id)
SELECT index_id, CAST(n_low AS BIGINT) AS n_low, CAST(n_lr AS BIGINT) AS n_low_retrieval, n_lr / n_low AS share,
       n_lr / n_low >= 0.5 AS flagged, CASE WHEN n_lr / n_low >= 0.5 THEN 0.9 END AS confidence
FROM agg
