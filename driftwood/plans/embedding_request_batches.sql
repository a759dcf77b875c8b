-- Documents with text in id order, packed 100 to a batch.
WITH d AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS p FROM documents WHERE text IS NOT NULL)
SELECT CAST(p // 100 AS BIGINT) AS batch_id, list(doc_id ORDER BY p) AS doc_ids, CAST(count(*) AS INTEGER) AS n_inputs
FROM d GROUP BY p // 100
