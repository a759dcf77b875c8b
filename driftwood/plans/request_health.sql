-- Attempts by status class, retries, tokens and latency percentiles per scoring endpoint.
WITH r AS (SELECT DISTINCT * FROM scoring_results)
SELECT endpoint,
       CAST(count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS BIGINT) AS n_2xx,
       CAST(count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS BIGINT) AS n_4xx,
       CAST(count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS BIGINT) AS n_5xx,
       CAST(sum(retries) AS BIGINT) AS retries,
       CAST(sum(input_token_count) + coalesce(sum(output_token_count), 0) AS BIGINT) AS tokens,
       quantile_cont(latency_ms, 0.0) AS p0, quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.9) AS p90, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99, quantile_cont(latency_ms, 1.0) AS p100
FROM r GROUP BY endpoint
