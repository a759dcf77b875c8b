-- The last number of arithmetic answers, the earliest letter of multiple-choice ones and other generations as they are.
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs),
j AS (SELECT o.*, b.dataset, b.answers,
             regexp_extract_all(raw_output, '-?([0-9]{1,3}(,[0-9]{3})+\b|[0-9]+)(\.[0-9]+)?') AS numbers,
             regexp_extract(regexp_replace(raw_output, '^Answer: ', ''), '[ABCD]') AS letter
      FROM o LEFT JOIN bench_items b USING (item_id))
SELECT output_id, item_id, model,
       CASE WHEN raw_output = '' THEN '' WHEN dataset = 'arith_word' THEN coalesce(replace(numbers[-1], ',', ''), '0')
            WHEN dataset = 'mcq_science' THEN letter ELSE raw_output END AS prediction,
       coalesce(answers[1], '') AS ground_truth FROM j
