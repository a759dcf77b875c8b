-- The three best retrieved documents of each trace, a document keeping its highest score and first content.
WITH c AS (__SPANS__),
d AS (SELECT trace_id, span_id, unnest(json_transform(json_extract_string(attributes, '$."retrieval.documents"'),
                                                      '[{"id":"VARCHAR","content":"VARCHAR","score":"DOUBLE"}]')) AS doc,
             unnest(range(CAST(json_array_length(json_extract_string(attributes, '$."retrieval.documents"')) AS BIGINT))) AS pos
      FROM c WHERE span_type = 'Retrieval' AND json_valid(json_extract_string(attributes, '$."retrieval.documents"'))),
o AS (SELECT trace_id, doc.id AS doc_id, doc.content AS content, doc.score AS score,
             row_number() OVER (PARTITION BY trace_id, doc.id ORDER BY span_id, pos) AS k FROM d WHERE doc.id IS NOT NULL),
per AS (SELECT trace_id, doc_id, max(score) AS score, max(CASE WHEN k = 1 THEN content END) AS content
        FROM o GROUP BY trace_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY score DESC NULLS LAST, doc_id) AS rank FROM per)
SELECT trace_id, CAST(rank AS INTEGER) AS rank, doc_id, content, score FROM ranked WHERE rank <= 3
