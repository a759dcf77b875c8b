-- The first samples of gen-large-2 paired with benchmark items by position.
WITH p AS (SELECT output_id, raw_output, row_number() OVER (ORDER BY output_id) - 1 AS pos
           FROM (SELECT DISTINCT ON (output_id) * FROM model_outputs) WHERE model = 'gen-large-2' AND sample_no = 0),
t AS (SELECT item_id, answers[1] AS gt, row_number() OVER (ORDER BY item_id) - 1 AS pos FROM bench_items)
SELECT CAST(coalesce(p.pos, t.pos) AS BIGINT) AS position, p.output_id, p.raw_output AS prediction, t.item_id,
       t.gt AS ground_truth
FROM p FULL OUTER JOIN t ON p.pos = t.pos
