-- Four simple models per series, judged on the last 12 weeks; the best one forecasts the next 4.
__DEMAND__,
cuts AS (SELECT date_diff('day', f, l) // 7 AS li, unnest([li - 12, li]) AS c FROM span),
targets AS (SELECT store_id, sku, c, i, units FROM present, cuts WHERE c < li AND i > c
            UNION ALL SELECT DISTINCT store_id, sku, c, li + h, NULL::DOUBLE FROM present, cuts, range(1, 5) r(h) WHERE c = li),
fit AS (SELECT store_id, sku, c, arg_max(units, i) AS naive, avg(units) AS mean, count(*) AS n, regr_slope(units, i) AS b,
               regr_intercept(units, i) AS a FROM present, cuts WHERE i <= c GROUP BY store_id, sku, c),
m AS (SELECT t.*, li, naive, coalesce(p.units, naive) AS seasonal, mean, CASE WHEN n < 2 THEN naive ELSE a + b * t.i END AS trend
      FROM targets t JOIN fit USING (store_id, sku, c) JOIN cuts USING (c)
      LEFT JOIN present p ON p.store_id = t.store_id AND p.sku = t.sku AND p.i = t.i - 52 AND p.i <= t.c),
e AS (SELECT store_id, sku, unnest([{'o': 1, 'm': 'naive', 'e': sqrt(avg((units - naive) ** 2))},
                                    {'o': 2, 'm': 'seasonal', 'e': sqrt(avg((units - seasonal) ** 2))},
                                    {'o': 3, 'm': 'average', 'e': sqrt(avg((units - mean) ** 2))},
                                    {'o': 4, 'm': 'trend', 'e': sqrt(avg((units - trend) ** 2))}], recursive := true)
      FROM m WHERE c < li GROUP BY store_id, sku),
lowest AS (SELECT store_id, sku, min(e) AS rmse FROM e GROUP BY store_id, sku),
best AS (SELECT store_id, sku, arg_min(m, o) AS model, any_value(rmse) AS rmse
         FROM e JOIN lowest USING (store_id, sku) WHERE e <= rmse + 1e-9 GROUP BY store_id, sku)
SELECT m.store_id, m.sku, CAST(f + to_days(CAST(m.i * 7 AS INTEGER)) AS DATE) AS week_start, coalesce(model, 'naive') AS model, rmse,
       CASE coalesce(model, 'naive') WHEN 'naive' THEN naive WHEN 'seasonal' THEN seasonal WHEN 'average' THEN mean ELSE trend END AS forecast
FROM m LEFT JOIN best USING (store_id, sku), span WHERE m.c = li
