-- Latency and throughput statistics of successful first pieces of scoring requests.
WITH r AS (SELECT DISTINCT * FROM scoring_results WHERE (segment IS NULL OR segment = 0) AND http_status = 200),
l AS (SELECT *, (end_ms - start_ms) / batch_size AS lat, input_token_count + output_token_count AS tok,
             input_char_count + output_char_count AS chr FROM r),
a AS (SELECT avg(lat) AS latency_mean, quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.9) AS p90,
             quantile_cont(lat, 0.99) AS p99,
             avg(CASE WHEN input_token_count <> 0 THEN lat / input_token_count END) AS pit,
             avg(CASE WHEN output_token_count <> 0 THEN lat / output_token_count END) AS pot,
             avg(CASE WHEN tok <> 0 THEN lat / tok END) AS pt,
             avg(CASE WHEN input_char_count <> 0 THEN lat / input_char_count END) AS pic,
             avg(CASE WHEN output_char_count <> 0 THEN lat / output_char_count END) AS poc,
             avg(CASE WHEN chr <> 0 THEN lat / chr END) AS pc,
             count(*) / ((max(end_ms) - min(start_ms)) / 1000.0) AS rps,
             sum(tok) / ((max(end_ms) - min(start_ms)) / 1000.0) AS tps FROM l)
SELECT 'all' AS "group", m AS metric_name, v AS metric_value FROM a, (VALUES
    ('latency_mean', 0), ('latency_p50', 1), ('latency_p90', 2), ('latency_p99', 3),
    ('latency_per_input_token_mean', 4), ('latency_per_output_token_mean', 5), ('latency_per_token_mean', 6),
    ('latency_per_input_char_mean', 7), ('latency_per_output_char_mean', 8), ('latency_per_char_mean', 9),
    ('requests_per_sec', 10), ('tokens_per_sec', 11)) t(m, i),
    LATERAL (SELECT [latency_mean, p50, p90, p99, pit, pot, pt, pic, poc, pc, rps, tps][i + 1] AS v)
