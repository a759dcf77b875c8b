-- Exact match and token F1 of extracted answers per dataset and model, for the short-answer datasets.
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs),
j AS (SELECT o.output_id, o.model, b.dataset, coalesce(o.raw_output, '') AS raw, b.answers
      FROM o JOIN bench_items b USING (item_id)
      WHERE b.dataset IN ('arith_word', 'mcq_science', 'reading_qa') AND len(b.answers) > 0),
x AS (SELECT *, CASE
        WHEN dataset = 'arith_word' THEN coalesce(
            regexp_extract_all(raw, '\\boxed\{([^{}]*)\}', 1)[-1],
            regexp_extract_all(raw, '(\d{1,3}(?:,\d{3})+(?:\.\d+)?|\d+(?:\.\d+)?)', 1)[-1], '0')
        WHEN dataset = 'mcq_science' THEN regexp_extract(raw, '\b([ABCD])\b', 1)
        ELSE raw END AS pred FROM j),
n AS (SELECT output_id, model, dataset,
             trim(regexp_replace(regexp_replace(lower(pred), '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'), '\s+', ' ', 'g')) AS p,
             list_transform(answers, lambda a: trim(regexp_replace(regexp_replace(lower(a), '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'), '\s+', ' ', 'g'))) AS refs
      FROM x),
pairs AS (SELECT output_id, model, dataset, p, unnest(refs) AS a FROM n),
tok AS (SELECT *, list_filter(string_split(p, ' '), lambda t: t <> '') AS pt, list_filter(string_split(a, ' '), lambda t: t <> '') AS at_ FROM pairs),
ov AS (SELECT *, list_sum(list_transform(list_distinct(pt), lambda t: least(len(list_filter(pt, lambda u: u = t)),
                                                                            len(list_filter(at_, lambda u: u = t))))) AS ovl
       FROM tok),
f AS (SELECT output_id, model, dataset, p = a AS em,
             CASE WHEN len(pt) = 0 AND len(at_) = 0 THEN 1.0 WHEN coalesce(ovl, 0) = 0 THEN 0.0
                  ELSE 2.0 * (ovl / len(pt)) * (ovl / len(at_)) / (ovl / len(pt) + ovl / len(at_)) END AS f1 FROM ov),
per AS (SELECT output_id, model, dataset, max(em::INT) AS em, max(f1) AS f1 FROM f GROUP BY output_id, model, dataset)
SELECT dataset, model, CAST(count(*) AS BIGINT) AS n, avg(em) AS exact_match, avg(f1) AS f1 FROM per GROUP BY dataset, model
