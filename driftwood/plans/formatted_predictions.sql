-- One labelled prediction per scoring request, pieces of segmented completions merged, with the first answer.
WITH r AS (SELECT DISTINCT ON (request_id, segment) * FROM scoring_results),
f AS (SELECT request_id, segment, request, http_status,
             json_extract_string(response, '$.choices[0].message.content') AS content,
             json_extract_string(response, '$.choices[0].finish_reason') AS finish,
             TRY_CAST(json_extract_string(response, '$.usage.prompt_tokens') AS BIGINT) AS pt,
             TRY_CAST(json_extract_string(response, '$.usage.completion_tokens') AS BIGINT) AS ct,
             TRY_CAST(json_extract_string(response, '$.usage.total_tokens') AS BIGINT) AS tt FROM r),
seg AS (SELECT request_id, arg_min(request, segment) AS request, arg_max(http_status, segment) AS http_status,
               string_agg(coalesce(content, ''), '' ORDER BY segment) AS content, arg_max(finish, segment) AS finish,
               arg_min(pt, segment) AS pt, arg_max(tt, segment) - arg_min(pt, segment) AS ct
        FROM f WHERE segment IS NOT NULL GROUP BY request_id),
one AS (SELECT request_id, request, http_status, content, finish, pt, ct FROM f WHERE segment IS NULL),
m AS (SELECT * FROM one UNION ALL SELECT * FROM seg),
l AS (SELECT *, TRY_CAST(json_extract_string(request, '$._item_id') AS BIGINT) AS item_id,
             CASE WHEN finish = 'content_filter' THEN 'safety_blocked' WHEN http_status = 200 THEN 'success'
                  ELSE 'failure' END AS status FROM m)
SELECT l.request_id, l.item_id, l.status, CASE WHEN status = 'failure' THEN '' ELSE coalesce(content, '') END AS prediction,
       coalesce(b.answers[1], '') AS ground_truth, pt AS prompt_tokens, ct AS completion_tokens
FROM l LEFT JOIN bench_items b ON b.item_id = l.item_id
