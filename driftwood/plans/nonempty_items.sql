-- Benchmark items with a non-blank question and at least one reference answer.
SELECT item_id, dataset, question FROM bench_items
WHERE question IS NOT NULL AND regexp_matches(question, '\S') AND answers IS NOT NULL AND len(answers) > 0
