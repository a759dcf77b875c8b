-- Programs and test programs of code generations: the fenced block (or the whole output) after the prompt header.
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs),
j AS (SELECT o.output_id, o.raw_output AS raw, b.question AS q, b.answers
      FROM o JOIN bench_items b USING (item_id) WHERE b.dataset = 'code_fn'),
l AS (SELECT *, string_split(raw, chr(10)) AS ls0 FROM j),
l2 AS (SELECT *, CASE WHEN ls0[-1] = '' THEN ls0[1:len(ls0) - 1] ELSE ls0 END AS ls FROM l),
fz AS (SELECT *, list_filter(list_transform(list_zip(ls, range(1, CAST(len(ls) AS BIGINT) + 1)),
                                            lambda z: CASE WHEN starts_with(z[1], '```') THEN z[2] END),
                             lambda i: i IS NOT NULL) AS fences FROM l2),
c AS (SELECT *, CASE WHEN len(fences) = 0 THEN raw
                     ELSE array_to_string(list_transform(ls[fences[1] + 1:coalesce(fences[2], len(ls) + 1) - 1],
                                                         lambda x: x || chr(10)), '') END AS code,
             regexp_extract(q, 'def\s+([A-Za-z_][A-Za-z0-9_]*)', 1) AS fname,
             string_split(q, chr(10)) AS ql FROM fz),
h AS (SELECT *, list_position(list_transform(ql, lambda x: starts_with(ltrim(x), 'def ')), true) AS def_at FROM c),
p AS (SELECT output_id, answers,
             CASE WHEN fname <> '' AND strpos(code, 'def ' || fname || '(') > 0
                  THEN CASE WHEN def_at > 1 THEN array_to_string(list_transform(ql[1:def_at - 1], lambda x: x || chr(10)), '')
                            ELSE '' END || code
                  ELSE q || code END AS program FROM h)
SELECT output_id, program, program || chr(10) || coalesce(array_to_string(answers, chr(10)), '') AS test_program FROM p
