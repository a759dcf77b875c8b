-- A region's total of a year earlier, split to families by their share in all units.
__DEMAND__,
d AS (SELECT store_id, sku, week_start, region, family, coalesce(units, 0) AS units FROM (SELECT DISTINCT * FROM demand_history)
      QUALIFY row_number() OVER (PARTITION BY store_id, sku, week_start ORDER BY loaded_at DESC) = 1),
weeks AS (SELECT CAST(l + to_days(CAST(h * 7 AS INTEGER)) AS DATE) AS week_start, f FROM span, range(1, 5) r(h)),
fc AS (SELECT r.region, w.week_start, CASE WHEN w.week_start - 364 >= f THEN
              coalesce((SELECT sum(units) FROM d WHERE d.region = r.region AND d.week_start = w.week_start - 364), 0) END AS v
       FROM (SELECT DISTINCT region FROM d) r, weeks w),
parts AS (SELECT region, family, sum(units) AS part, sum(sum(units)) OVER (PARTITION BY region) AS whole FROM d GROUP BY region, family)
SELECT region, family, week_start, CASE WHEN whole <> 0 THEN v * part / whole END AS forecast FROM parts JOIN fc USING (region)
