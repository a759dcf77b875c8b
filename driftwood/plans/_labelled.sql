gt AS (SELECT DISTINCT * FROM ground_truth),
latest_label AS (
    SELECT correlation_key, actual_label FROM (
        SELECT *, row_number() OVER (PARTITION BY correlation_key
                                     ORDER BY labelled_at DESC, actual_label DESC NULLS LAST) AS rn FROM gt)
    WHERE rn = 1 AND actual_label IS NOT NULL
)
