-- Unbiased pass@k per model over code items with recorded test outcomes.
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs),
per AS (
    SELECT o.item_id, o.model, count(*) AS n, count(*) FILTER (WHERE o.passed) AS c
    FROM o JOIN bench_items b ON b.item_id = o.item_id
    WHERE b.dataset = 'code_fn' AND o.passed IS NOT NULL GROUP BY o.item_id, o.model
), ks AS (SELECT unnest([1, 5]) AS k),
scored AS (
    SELECT model, k, CASE WHEN n - c < k THEN 1.0
                          ELSE 1.0 - exp(lgamma(n - c + 1) - lgamma(n - c - k + 1) - lgamma(n + 1) + lgamma(n - k + 1)) END AS p
    FROM per, ks WHERE n >= k
)
SELECT model, CAST(k AS INTEGER) AS k, avg(p) AS pass_at_k, CAST(count(*) AS BIGINT) AS n_items FROM scored GROUP BY model, k
