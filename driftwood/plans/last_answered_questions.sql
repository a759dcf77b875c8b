-- The last answerable question of each conversation, its answer, and the answered questions before it.
WITH once AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
clear AS (SELECT conv_id FROM once GROUP BY conv_id HAVING count(*) = count(DISTINCT turn)),
said AS (SELECT *, lead(role) OVER w AS next_role, lead(text) OVER w AS answer
         FROM once JOIN clear USING (conv_id) WINDOW w AS (PARTITION BY conv_id ORDER BY turn)),
asked AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS back FROM said
          WHERE role = 'user' AND next_role = 'assistant' AND regexp_matches(text, '\S') AND regexp_matches(answer, '\S')
            AND answer <> 'CANNOTANSWER')
SELECT a.conv_id, a.text AS question, a.answer,
       coalesce((SELECT first(s.text ORDER BY s.turn) FROM said s WHERE s.conv_id = a.conv_id AND s.role = 'system'), '') AS context,
       coalesce((SELECT string_agg(e.text || chr(10) || e.answer, chr(10) ORDER BY e.turn) FROM asked e
                 WHERE e.conv_id = a.conv_id AND e.back > 1), '') AS history,
       CAST((SELECT count(*) FROM asked e WHERE e.conv_id = a.conv_id AND e.back > 1) AS INTEGER) AS n_history
FROM asked a WHERE a.back = 1
