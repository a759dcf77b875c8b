-- Rows read and rows that survive cleaning, per log table and day.
WITH envelopes AS (
  SELECT DISTINCT 'input_logs' AS table_name, id, folder, data, dataref FROM input_logs
  UNION ALL SELECT DISTINCT 'output_logs', id, folder, data, dataref FROM output_logs),
payloads AS (SELECT table_name, folder, coalesce(data, content) AS payload
             FROM envelopes LEFT JOIN payload_files ON data IS NULL AND dataref = path),
flagged AS (
  SELECT table_name, folder, coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY', false) AS kept
  FROM payloads
  UNION ALL
  SELECT 'trace_spans', folder, regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?')
         AND regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?')
         AND try_cast(replace(rtrim(start_time, 'Z'), 'T', ' ') AS TIMESTAMP) IS NOT NULL
         AND try_cast(replace(rtrim(end_time, 'Z'), 'T', ' ') AS TIMESTAMP) IS NOT NULL
  FROM (SELECT DISTINCT context, folder, start_time, end_time FROM trace_spans)),
counted AS (
  SELECT table_name, coalesce(left(folder, 10), 'all') AS day, count(*) AS rows_in, count(*) FILTER (WHERE kept) AS rows_kept
  FROM (SELECT * FROM flagged UNION ALL SELECT table_name, NULL, kept FROM flagged) GROUP BY ALL)
SELECT *, (rows_in - rows_kept) / rows_in AS drop_rate,
       CASE WHEN (rows_in - rows_kept) / rows_in > 0.33 THEN 'fail' WHEN (rows_in - rows_kept) / rows_in > 0.10 THEN 'warn' ELSE 'ok' END AS status
FROM counted
