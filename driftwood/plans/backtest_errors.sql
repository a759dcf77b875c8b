-- Error measures of the naive backtest predictions.
WITH bt AS (__BACKTEST__),
e AS (SELECT prediction - actual AS e, actual FROM bt),
a AS (SELECT avg(e * e) AS mse, avg(abs(e)) AS mae, sum(e * e) AS sse, var_pop(actual) * count(*) AS sst,
             avg(CASE WHEN actual <> 0 THEN abs(e) / abs(actual) END) AS mape, max(actual) - min(actual) AS rng,
             quantile_cont(abs(e), 0.5) AS med FROM e)
SELECT 'rmse' AS metric_name, sqrt(mse) AS metric_value FROM a
UNION ALL SELECT 'mae', mae FROM a
UNION ALL SELECT 'r2', CASE WHEN sst <> 0 THEN 1 - sse / sst END FROM a
UNION ALL SELECT 'mape', mape FROM a
UNION ALL SELECT 'median_abs_error', med FROM a
UNION ALL SELECT 'normalized_rmse', CASE WHEN rng <> 0 THEN sqrt(mse) / rng END FROM a
UNION ALL SELECT 'normalized_mae', CASE WHEN rng <> 0 THEN mae / rng END FROM a
