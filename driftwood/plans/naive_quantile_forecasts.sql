-- Per series the last present value, with 10% and 90% quantiles of week-to-week changes added, for 4 weeks ahead.
__DEMAND__,
diffs AS (SELECT store_id, sku, i, units, units - lag(units) OVER (PARTITION BY store_id, sku ORDER BY i) AS d FROM present),
per AS (SELECT store_id, sku, arg_max(units, i) AS point, count(*) AS n, quantile_cont(d, 0.1) AS q1,
               quantile_cont(d, 0.9) AS q9 FROM diffs GROUP BY store_id, sku),
weeks AS (SELECT unnest(range(1, 5)) AS h)
SELECT store_id, sku, CAST(l + to_days(CAST(h * 7 AS INTEGER)) AS DATE) AS week_start, point,
       CASE WHEN n >= 2 THEN point + q1 END AS q10, CASE WHEN n >= 2 THEN point + q9 END AS q90
FROM per, weeks, span
