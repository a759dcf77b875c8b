-- The first failing shape rule of each conversation that breaks one.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST) - 1 AS k FROM conversations),
agg AS (
    SELECT conv_id, count(*) AS n, count(DISTINCT turn) AS n_turns, count(*) FILTER (WHERE turn IS NULL) AS null_turns,
           count(*) FILTER (WHERE text IS NULL OR NOT regexp_matches(text, '\S')) AS empty,
           count(*) FILTER (WHERE role IS NULL OR role NOT IN ('system', 'user', 'assistant')) AS unknown,
           max(CASE WHEN k = 0 THEN role END) AS first_role,
           count(*) FILTER (WHERE k > 0 AND role IS DISTINCT FROM CASE WHEN k % 2 = 1 THEN 'user' ELSE 'assistant' END
                              AND role IS NOT NULL) AS misordered,
           arg_max(role, k) AS last_role
    FROM r GROUP BY conv_id
), e AS (
    SELECT conv_id, CASE WHEN null_turns > 0 OR n_turns < n THEN 'duplicate_turn'
                         WHEN empty > 0 THEN 'empty_message'
                         WHEN unknown > 0 THEN 'unknown_role'
                         WHEN first_role IS DISTINCT FROM 'system' THEN 'first_not_system'
                         WHEN misordered > 0 THEN 'bad_order'
                         WHEN n < 3 THEN 'too_short'
                         WHEN last_role = 'user' THEN 'incomplete_pair' END AS error
    FROM agg
)
SELECT conv_id, error FROM e WHERE error IS NOT NULL
