-- Call counts, status shares, token sums and means and truncation waste per node, by model and over all models.
WITH c AS (SELECT * FROM llm_calls WHERE status_code IS NOT NULL AND node_id IS NOT NULL
           AND (status_code <> 200 OR (id IS NOT NULL AND prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL
                                       AND total_tokens IS NOT NULL))),
g AS (SELECT node_id, model AS gp, * EXCLUDE (node_id) FROM c UNION ALL SELECT node_id, 'Aggregate', * EXCLUDE (node_id) FROM c),
a AS (SELECT node_id, gp, count(*) AS n, count(*) FILTER (WHERE status_code = 429) AS n429,
             count(*) FILTER (WHERE status_code = 200) AS n200,
             count(*) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS nlen,
             sum(prompt_tokens) FILTER (WHERE status_code = 200) AS sp, avg(prompt_tokens) FILTER (WHERE status_code = 200) AS ap,
             sum(completion_tokens) FILTER (WHERE status_code = 200) AS sc, avg(completion_tokens) FILTER (WHERE status_code = 200) AS ac,
             sum(total_tokens) FILTER (WHERE status_code = 200) AS st, avg(total_tokens) FILTER (WHERE status_code = 200) AS avg_tt,
             sum(prompt_tokens) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS spl,
             avg(prompt_tokens) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS apl,
             sum(completion_tokens) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS scl,
             avg(completion_tokens) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS acl,
             sum(total_tokens) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS stl,
             avg(total_tokens) FILTER (WHERE status_code = 200 AND finish_reason = 'length') AS atl
      FROM g GROUP BY node_id, gp),
m AS (
    SELECT node_id, gp, unnest([
        {'k': 'num_calls', 'v': CAST(n AS DOUBLE)}, {'k': 'num_calls_with_status_code_429', 'v': n429},
        {'k': 'num_calls_with_status_code_200', 'v': n200},
        {'k': 'percentage_calls_with_status_code_429', 'v': n429 / n},
        {'k': 'percentage_calls_with_status_code_200', 'v': n200 / n},
        {'k': 'sum_prompt_tokens', 'v': sp}, {'k': 'avg_prompt_tokens', 'v': ap},
        {'k': 'sum_completion_tokens', 'v': sc}, {'k': 'avg_completion_tokens', 'v': ac},
        {'k': 'sum_total_tokens', 'v': st}, {'k': 'avg_total_tokens', 'v': avg_tt},
        {'k': 'num_calls_with_finish_reason_length', 'v': nlen},
        {'k': 'percentage_calls_wasted_due_to_truncation', 'v': CASE WHEN n200 > 0 THEN nlen / n200 END},
        {'k': 'sum_prompt_tokens_truncated', 'v': spl}, {'k': 'avg_prompt_tokens_truncated', 'v': apl},
        {'k': 'sum_completion_tokens_truncated', 'v': scl}, {'k': 'avg_completion_tokens_truncated', 'v': acl},
        {'k': 'sum_total_tokens_truncated', 'v': stl}, {'k': 'avg_total_tokens_truncated', 'v': atl}]) AS kv
    FROM a)
SELECT node_id AS "group", gp AS group_pivot, kv.k AS metric_name, CAST(kv.v AS DOUBLE) AS metric_value
FROM m WHERE kv.v IS NOT NULL
