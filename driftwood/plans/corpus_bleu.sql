-- Corpus BLEU-1 to BLEU-4 with brevity penalty of news summaries per model, no smoothing.
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs),
items AS (SELECT item_id, answers FROM bench_items WHERE dataset = 'news_summary' AND len(answers) > 0),
outs AS (SELECT o.output_id, o.item_id, o.model,
                list_filter(regexp_split_to_array(lower(coalesce(o.raw_output, '')), '[^\pL\pN]+'), lambda t: t <> '') AS tk
         FROM o JOIN items USING (item_id)),
refs AS (SELECT item_id, unnest(answers) AS ref, unnest(range(CAST(len(answers) AS BIGINT))) AS rid FROM items),
rtok AS (SELECT item_id, rid, list_filter(regexp_split_to_array(lower(coalesce(ref, '')), '[^\pL\pN]+'), lambda t: t <> '') AS tk
         FROM refs),
ns AS (SELECT unnest([1, 2, 3, 4]) AS n),
og AS (SELECT output_id, item_id, model, n,
              unnest(list_transform(range(CAST(greatest(len(tk) - n + 1, 0) AS BIGINT)),
                                    lambda i: array_to_string(tk[i + 1:i + n], ' '))) AS g FROM outs, ns),
oc AS (SELECT output_id, item_id, model, n, g, count(*) AS c FROM og GROUP BY output_id, item_id, model, n, g),
rg AS (SELECT item_id, rid, n,
              unnest(list_transform(range(CAST(greatest(len(tk) - n + 1, 0) AS BIGINT)),
                                    lambda i: array_to_string(tk[i + 1:i + n], ' '))) AS g FROM rtok, ns),
rc AS (SELECT item_id, n, g, max(c) AS rc FROM (SELECT item_id, rid, n, g, count(*) AS c FROM rg GROUP BY item_id, rid, n, g)
       GROUP BY item_id, n, g),
clip AS (SELECT oc.model, oc.n, sum(least(oc.c, coalesce(rc.rc, 0))) AS m, sum(oc.c) AS t
         FROM oc LEFT JOIN rc ON rc.item_id = oc.item_id AND rc.n = oc.n AND rc.g = oc.g GROUP BY oc.model, oc.n),
lens AS (SELECT o.model, len(o.tk) AS c,
                (SELECT arg_min(len(r.tk), [abs(len(r.tk) - len(o.tk)), len(r.tk)]) FROM rtok r WHERE r.item_id = o.item_id) AS rl
         FROM outs o),
bp AS (SELECT model, CASE WHEN sum(c) > sum(rl) THEN 1.0 ELSE exp(1 - sum(rl) / sum(c)) END AS bp FROM lens GROUP BY model),
pv AS (SELECT model, coalesce(max(CASE WHEN n = 1 AND t > 0 THEN m / t END), 0) AS p1,
              coalesce(max(CASE WHEN n = 2 AND t > 0 THEN m / t END), 0) AS p2,
              coalesce(max(CASE WHEN n = 3 AND t > 0 THEN m / t END), 0) AS p3,
              coalesce(max(CASE WHEN n = 4 AND t > 0 THEN m / t END), 0) AS p4 FROM clip GROUP BY model)
SELECT b.model,
       CASE WHEN p1 = 0 THEN 0.0 ELSE bp * p1 END AS bleu1,
       CASE WHEN p1 = 0 OR p2 = 0 THEN 0.0 ELSE bp * exp((ln(p1) + ln(p2)) / 2) END AS bleu2,
       CASE WHEN p1 = 0 OR p2 = 0 OR p3 = 0 THEN 0.0 ELSE bp * exp((ln(p1) + ln(p2) + ln(p3)) / 3) END AS bleu3,
       CASE WHEN p1 = 0 OR p2 = 0 OR p3 = 0 OR p4 = 0 THEN 0.0
            ELSE bp * exp((ln(p1) + ln(p2) + ln(p3) + ln(p4)) / 4) END AS bleu4
FROM bp b LEFT JOIN pv USING (model)
