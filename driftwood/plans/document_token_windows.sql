-- Overlapping 256-token windows, stride 128, of every document's white-space tokens.
WITH d AS (SELECT doc_id, list_filter(regexp_split_to_array(coalesce(text, ''), '\s+'), lambda t: t <> '') AS toks FROM documents),
c AS (SELECT doc_id, toks, len(toks) AS n,
             CASE WHEN len(toks) = 0 THEN 0 WHEN len(toks) <= 256 THEN 1 ELSE 1 + CAST(ceil((len(toks) - 256) / 128.0) AS INTEGER) END AS w
      FROM d),
x AS (SELECT doc_id, toks, unnest(range(CAST(w AS BIGINT))) AS i FROM c WHERE w > 0)
SELECT doc_id, CAST(i AS INTEGER) AS window_index, toks[i * 128 + 1: i * 128 + 256] AS tokens,
       CAST(len(toks[i * 128 + 1: i * 128 + 256]) AS INTEGER) AS n_tokens
FROM x
