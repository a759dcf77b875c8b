-- Naive forecasts (last present value at or before the origin) from origins 51, 55, ... next to the actuals.
__DEMAND__,
origins AS (SELECT unnest(range(51, (SELECT date_diff('day', f, l) // 7 FROM span) - 4 + 1, 4)) AS o),
preds AS (SELECT p.store_id, p.sku, o.o, arg_max(p.units, p.i) AS prediction
          FROM present p, origins o WHERE p.i <= o.o GROUP BY p.store_id, p.sku, o.o),
acts AS (SELECT p.store_id, p.sku, o.o, p.i, p.units AS actual
         FROM present p, origins o WHERE p.i > o.o AND p.i <= o.o + 4)
SELECT a.store_id, a.sku, CAST(f + to_days(CAST(a.o * 7 AS INTEGER)) AS DATE) AS origin, CAST(f + to_days(CAST(a.i * 7 AS INTEGER)) AS DATE) AS week_start,
       CAST(a.i - a.o AS INTEGER) AS horizon, prediction, actual
FROM acts a JOIN preds p ON p.store_id = a.store_id AND p.sku = a.sku AND p.o = a.o, span
