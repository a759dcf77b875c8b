WITH h AS (SELECT DISTINCT * FROM demand_history),
latest AS (
    SELECT store_id, sku, region, week_start, units FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, sku, week_start ORDER BY loaded_at DESC) AS rn FROM h)
    WHERE rn = 1
), span AS (SELECT min(week_start) AS f, max(week_start) AS l FROM latest),
present AS (
    SELECT store_id, sku, CAST(date_diff('day', f, week_start) // 7 AS INTEGER) AS i, units
    FROM latest, span WHERE units IS NOT NULL
)
