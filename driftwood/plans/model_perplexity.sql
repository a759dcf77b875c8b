-- Mean per-output and pooled perplexity of the logged token log-probabilities per model.
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs),
vals AS (SELECT output_id, model, list_filter(token_logprobs, lambda x: x IS NOT NULL) AS lp FROM o),
rows AS (SELECT model, list_sum(lp) AS s, len(lp) AS n FROM vals WHERE lp IS NOT NULL AND len(lp) > 0)
SELECT model, CAST(count(*) AS BIGINT) AS n_outputs, avg(exp(-s / n)) AS mean_row_perplexity,
       exp(-sum(s) / sum(n)) AS pooled_perplexity
FROM rows GROUP BY model
