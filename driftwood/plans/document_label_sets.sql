-- Subset accuracy, macro precision, recall and F1 and mean Jaccard of two document labels against the length and
-- exclamation-mark rules.
WITH j AS (
    SELECT coalesce(l.quality = 1, false) AS tq, coalesce(l.toxic = 1, false) AS tt,
           coalesce(d.n_chars >= 500, false) AS pq, coalesce(strpos(d.text, '!') > 0, false) AS pt
    FROM labels l JOIN documents d USING (doc_id)
), s AS (
    SELECT count(*) AS n, avg(CASE WHEN tq = pq AND tt = pt THEN 1.0 ELSE 0.0 END) AS subset_accuracy,
           avg(CASE WHEN (tq OR pq)::INT + (tt OR pt)::INT = 0 THEN 1.0
                    ELSE ((tq AND pq)::INT + (tt AND pt)::INT) / ((tq OR pq)::INT + (tt OR pt)::INT) END) AS iou,
           count(*) FILTER (WHERE tq AND pq) AS tpq, count(*) FILTER (WHERE pq) AS ppq, count(*) FILTER (WHERE tq) AS ttq,
           count(*) FILTER (WHERE tt AND pt) AS tpt, count(*) FILTER (WHERE pt) AS ppt, count(*) FILTER (WHERE tt) AS ttt
    FROM j
), r AS (
    SELECT *, CASE WHEN ppq > 0 THEN tpq / ppq ELSE 0 END AS p1, CASE WHEN ttq > 0 THEN tpq / ttq ELSE 0 END AS r1,
              CASE WHEN ppt > 0 THEN tpt / ppt ELSE 0 END AS p2, CASE WHEN ttt > 0 THEN tpt / ttt ELSE 0 END AS r2 FROM s
)
SELECT CAST(n AS BIGINT) AS n, subset_accuracy, (p1 + p2) / 2 AS macro_precision, (r1 + r2) / 2 AS macro_recall,
       ((CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END)
        + (CASE WHEN p2 + r2 > 0 THEN 2 * p2 * r2 / (p2 + r2) ELSE 0 END)) / 2 AS macro_f1, iou
FROM r
