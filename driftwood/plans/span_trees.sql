-- One row per trace tree: root times, input and output from events or attributes, and the tree's span count.
WITH RECURSIVE c AS (SELECT * FROM (__SPANS__)),
e AS (SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, parent_id FROM c),
tree(trace_id, span_id, root, depth) AS (
    SELECT trace_id, span_id, span_id, 0 FROM e WHERE parent_id IS NULL
    UNION ALL
    SELECT e.trace_id, e.span_id, t.root, t.depth + 1 FROM e JOIN tree t ON e.trace_id = t.trace_id AND e.parent_id = t.span_id
    WHERE t.depth < 64
),
sizes AS (SELECT trace_id, root, count(*) AS n FROM tree GROUP BY trace_id, root),
roots AS (SELECT DISTINCT ON (trace_id, span_id) * FROM c WHERE parent_id IS NULL),
ev AS (SELECT trace_id, span_id,
              list_filter(CAST(json_extract(CASE WHEN json_valid(events) THEN events ELSE '[]' END, '$[*]') AS JSON[]),
                          lambda x: json_extract_string(x, '$.name') = 'function.inputs') AS ins,
              list_filter(CAST(json_extract(CASE WHEN json_valid(events) THEN events ELSE '[]' END, '$[*]') AS JSON[]),
                          lambda x: json_extract_string(x, '$.name') = 'function.output') AS outs
       FROM roots),
io AS (SELECT r.trace_id, r.span_id, r.start_time, r.end_time,
              coalesce(json_extract_string(json_extract_string(ev.ins[1], '$.attributes'), '$.payload'),
                       json_extract_string(r.attributes, '$.inputs')) AS input,
              coalesce(json_extract_string(json_extract_string(ev.outs[1], '$.attributes'), '$.payload'),
                       json_extract_string(r.attributes, '$.output')) AS output,
              row_number() OVER (PARTITION BY r.trace_id ORDER BY r.span_id) - 1 AS i,
              count(*) OVER (PARTITION BY r.trace_id) AS k
       FROM roots r JOIN ev USING (trace_id, span_id))
SELECT CASE WHEN k > 1 THEN io.trace_id || '_' || CAST(i AS VARCHAR) ELSE io.trace_id END AS trace_id,
       io.span_id AS root_span_id, start_time, end_time, input, output, CAST(s.n AS BIGINT) AS span_count
FROM io JOIN sizes s ON s.trace_id = io.trace_id AND s.root = io.span_id
WHERE input IS NOT NULL AND output IS NOT NULL
