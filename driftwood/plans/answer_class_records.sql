-- Multiple-choice items with the answer letter mapped to its class index.
SELECT item_id, question, choices,
       CAST(CASE answer_key WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3 END AS INTEGER) AS label
FROM bench_items WHERE dataset = 'mcq_science'
