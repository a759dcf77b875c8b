-- Mean over series of each series' backtest RMSE and MAE.
WITH bt AS (__BACKTEST__),
per AS (SELECT store_id, sku, sqrt(avg((prediction - actual) ^ 2)) AS rmse, avg(abs(prediction - actual)) AS mae
        FROM bt GROUP BY store_id, sku)
SELECT 'rmse' AS metric_name, avg(rmse) AS metric_value, CAST(count(*) AS BIGINT) AS n_series FROM per
UNION ALL
SELECT 'mae', avg(mae), CAST(count(*) AS BIGINT) FROM per
