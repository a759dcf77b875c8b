-- The best retrieved documents of each trace rendered as prompt context.
WITH h AS (__HITS__)
SELECT trace_id, string_agg('Content: ' || coalesce(content, '') || chr(10) || 'Source: ' || doc_id,
                            chr(10) || chr(10) ORDER BY rank) AS context
FROM h GROUP BY trace_id
