-- Retrieval spans with their query, document count and best score, and the lookup settings of the parent span.
WITH c AS (__SPANS__),
r AS (SELECT trace_id, span_id, parent_id, json_extract_string(attributes, '$."retrieval.query"') AS query,
             TRY_CAST(json_extract_string(attributes, '$."retrieval.documents"') AS JSON) AS docs
      FROM c WHERE span_type = 'Retrieval'),
p AS (SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id AS parent_id,
             json_extract_string(attributes, '$.inputs') AS inputs FROM c)
SELECT r.trace_id, r.span_id, json_extract_string(p.inputs, '$.index') AS index_id, r.query,
       TRY_CAST(json_extract_string(p.inputs, '$.top_k') AS INTEGER) AS top_k,
       json_extract_string(p.inputs, '$.query_type') AS query_type,
       CAST(coalesce(json_array_length(r.docs), 0) AS INTEGER) AS n_docs,
       list_max(CAST(json_extract(r.docs, '$[*].score') AS DOUBLE[])) AS best_score
FROM r JOIN p ON p.trace_id = r.trace_id AND p.parent_id = r.parent_id
