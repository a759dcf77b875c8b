-- Documents in chunks of at most 768 tokens, cut at the last paragraph, line, sentence or word end in reach.
WITH RECURSIVE pieces AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*') AS p FROM documents WHERE text IS NOT NULL),
coded AS (
  SELECT doc_id, p, len(p) AS n, array_to_string(list_transform(p, lambda x:
    CASE WHEN length(x) - length(replace(x, chr(10), '')) > 1 THEN 'p' WHEN contains(x, chr(10)) THEN 'l'
         WHEN regexp_matches(x, '[.!?][\x20\x09-\x0D]*$') THEN 's' ELSE 'w' END), '') AS codes
  FROM pieces WHERE len(p) > 0),
cuts AS (
  SELECT doc_id, -1 AS chunk_index, 0 AS since, 0 AS upto, '' AS boundary FROM coded
  UNION ALL
  SELECT doc_id, chunk_index + 1, upto,
         CASE WHEN boundary = 'end' THEN n ELSE upto + 769 - strpos(reverse(reach), left(boundary, 1)) END, boundary
  FROM (SELECT c.*, n, substr(codes, upto + 1, 768) AS reach,
               CASE WHEN n - upto <= 768 THEN 'end' WHEN contains(substr(codes, upto + 1, 768), 'p') THEN 'paragraph'
                    WHEN contains(substr(codes, upto + 1, 768), 'l') THEN 'line'
                    WHEN contains(substr(codes, upto + 1, 768), 's') THEN 'sentence' ELSE 'word' END AS boundary
        FROM (SELECT doc_id, chunk_index, upto FROM cuts) c JOIN coded USING (doc_id) WHERE upto < n))
SELECT doc_id, chunk_index, regexp_replace(array_to_string(p[since + 1:upto], ''), '[\x20\x09-\x0D]+$', '') AS content,
       CAST(upto - since AS INTEGER) AS n_tokens, boundary
FROM cuts JOIN coded USING (doc_id) WHERE chunk_index >= 0
