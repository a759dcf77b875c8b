-- The question and answer members of each trace's JSON input and output.
WITH RECURSIVE __TREES_BODY__
SELECT trace_id,
       CASE WHEN json_valid(input) AND json_type(input) = 'OBJECT' THEN json_extract_string(input, '$.question') END AS question,
       CASE WHEN json_valid(output) AND json_type(output) = 'OBJECT' THEN json_extract_string(output, '$.answer') END AS answer
FROM trees
