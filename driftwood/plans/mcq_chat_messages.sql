-- System message and lettered question per multiple-choice item.
SELECT item_id,
       [{'role': 'system', 'content': 'Answer with the letter of the correct choice.'},
        {'role': 'user', 'content': regexp_replace(question, '^\s+|\s+$', '', 'g') || coalesce(array_to_string(
            list_transform(list_zip(choices, range(CAST(len(choices) AS BIGINT))),
                           lambda z: chr(10) || chr(65 + CAST(z[2] AS INTEGER)) || '. ' || coalesce(z[1], '')), ''), '')}] AS messages,
       answer_key AS ground_truth
FROM bench_items WHERE dataset = 'mcq_science' AND question IS NOT NULL
