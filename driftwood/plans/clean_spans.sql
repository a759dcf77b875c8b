-- Spans with both times parsed, ids, type, framework and status promoted; repeats once.
WITH s AS (SELECT DISTINCT ON (context) * FROM trace_spans),
t AS (SELECT *,
        CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$')
             THEN TRY_CAST(replace(replace(start_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS st,
        CASE WHEN regexp_matches(end_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$')
             THEN TRY_CAST(replace(replace(end_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS et
      FROM s)
SELECT json_extract_string(context, '$.trace_id') AS trace_id, json_extract_string(context, '$.span_id') AS span_id,
       parent_id, name, st AS start_time, et AS end_time,
       CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.span_type') END AS span_type,
       CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.framework') END AS framework,
       json_extract_string(status, '$.status_code') AS status, attributes, events
FROM t WHERE st IS NOT NULL AND et IS NOT NULL
