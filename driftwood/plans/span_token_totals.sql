-- Token totals and means of LLM and embedding spans, over all spans and per model.
WITH s AS (SELECT DISTINCT ON (context) * FROM trace_spans),
t AS (
    SELECT coalesce(TRY_CAST(coalesce(json_extract_string(attributes, '$."embedding.usage.prompt_tokens"'),
                                      json_extract_string(attributes, '$."llm.token_count.prompt"'),
                                      json_extract_string(attributes, '$."llm.usage.prompt_tokens"'),
                                      json_extract_string(attributes, '$."embedding.token_count.prompt"')) AS DOUBLE), 0) AS prompt,
           coalesce(TRY_CAST(coalesce(json_extract_string(attributes, '$."llm.token_count.completion"'),
                                      json_extract_string(attributes, '$."llm.usage.completion_tokens"')) AS DOUBLE), 0) AS completion,
           coalesce(TRY_CAST(coalesce(json_extract_string(attributes, '$."embedding.usage.total_tokens"'),
                                      json_extract_string(attributes, '$."llm.token_count.total"'),
                                      json_extract_string(attributes, '$."embedding.token_count.total"'),
                                      json_extract_string(attributes, '$."llm.usage.total_tokens"')) AS DOUBLE), 0) AS total,
           coalesce(json_extract_string(attributes, '$."llm.response.model"'),
                    json_extract_string(attributes, '$."embedding.response.model"'),
                    json_extract_string(attributes, '$."llm.model"'),
                    json_extract_string(attributes, '$."embedding.model"')) AS model
    FROM s WHERE json_extract_string(attributes, '$.span_type') IN ('LLM', 'Embedding')
),
g AS (SELECT 'Aggregate' AS grp, * FROM t UNION ALL SELECT model, * FROM t WHERE model IS NOT NULL),
a AS (SELECT grp, sum(total) AS tt, sum(prompt) AS tp, sum(completion) AS tc, avg(total) AS avg_t, avg(prompt) AS avg_p,
             avg(completion) AS avg_c, count(*) AS n FROM g GROUP BY grp)
SELECT grp AS "group", 'TotalTokenCount' AS metric_name, tt AS metric_value, CAST(n AS BIGINT) AS n_spans FROM a
UNION ALL SELECT grp, 'TotalPromptCount', tp, CAST(n AS BIGINT) FROM a
UNION ALL SELECT grp, 'TotalCompletionCount', tc, CAST(n AS BIGINT) FROM a
UNION ALL SELECT grp, 'AvgTokenCount', avg_t, CAST(n AS BIGINT) FROM a
UNION ALL SELECT grp, 'AvgPromptCount', avg_p, CAST(n AS BIGINT) FROM a
UNION ALL SELECT grp, 'AvgCompletionCount', avg_c, CAST(n AS BIGINT) FROM a
