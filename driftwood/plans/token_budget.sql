-- Requests per endpoint and their input tokens plus requested completion limit.
WITH r AS (
    SELECT DISTINCT request_id, endpoint, input_token_count, request FROM scoring_results
    WHERE segment IS NULL OR segment = 0
)
SELECT endpoint, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(sum(input_token_count + coalesce(TRY_CAST(json_extract_string(request, '$.max_tokens') AS BIGINT), 0)) AS BIGINT) AS estimated_tokens
FROM r GROUP BY endpoint
