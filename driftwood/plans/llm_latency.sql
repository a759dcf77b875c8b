-- Latency in milliseconds of LLM spans per model and over all of them.
WITH s AS (__SPANS__),
l AS (SELECT date_diff('microsecond', start_time, end_time) / 1000 AS ms,
             coalesce(json_extract_string(attributes, '$."llm.response.model"'), json_extract_string(attributes, '$."llm.model"')) AS model
      FROM s WHERE span_type = 'LLM'),
g AS (SELECT 'Aggregate' AS grp, ms FROM l UNION ALL SELECT model, ms FROM l WHERE model IS NOT NULL)
SELECT grp AS "group", count(*) AS n_spans, avg(ms) AS latency_mean, quantile_cont(ms, 0.5) AS latency_p50,
       quantile_cont(ms, 0.9) AS latency_p90, quantile_cont(ms, 0.99) AS latency_p99 FROM g GROUP BY grp
