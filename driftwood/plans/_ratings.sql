latest_reply AS (
    SELECT trace_id, metric, reply FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id, metric ORDER BY judged_at DESC, reply DESC) AS rn
        FROM judge_replies) WHERE rn = 1
), rating AS (
    SELECT * FROM (
        SELECT trace_id, metric,
               CASE WHEN strpos(reply, '# Result') > 0
                    THEN TRY_CAST(regexp_extract(string_split(reply, '# Result')[-1], '([+-]?\d+)', 1) AS INTEGER) END AS rating
        FROM latest_reply) WHERE rating BETWEEN 1 AND 5
)
