-- Predictions with the item of the greatest id whose prompt has the same letters, digits and blanks.
WITH f AS (__FORMATTED__),
r AS (SELECT request_id, arg_min(request, coalesce(segment, 0)) AS request FROM scoring_results GROUP BY request_id),
k AS (SELECT request_id, regexp_replace(array_to_string(CAST(json_extract_string(request, '$.messages[*].content') AS VARCHAR[]), ' '),
                                        '[^A-Za-z0-9 ]', '', 'g') AS k FROM r),
i AS (SELECT regexp_replace(question || coalesce(chr(10) || left(context, 2000), ''), '[^A-Za-z0-9 ]', '', 'g') AS k,
             max(item_id) AS item_id FROM bench_items WHERE question IS NOT NULL GROUP BY 1)
SELECT f.request_id, i.item_id, f.status, f.prediction, coalesce(b.answers[1], '') AS ground_truth
FROM f JOIN k USING (request_id) LEFT JOIN i ON i.k = k.k LEFT JOIN bench_items b ON b.item_id = i.item_id
