-- Region forecasts (mean of the last 8 weekly totals) split to series by average historical proportions.
__DEMAND__,
series AS (SELECT store_id, sku, any_value(region) AS region FROM latest GROUP BY store_id, sku),
pres AS (SELECT p.*, s.region FROM present p JOIN series s USING (store_id, sku)),
tot AS (SELECT region, i, sum(units) AS total FROM pres GROUP BY region, i),
lastw AS (SELECT date_diff('day', f, l) // 7 AS li FROM span),
lvl AS (SELECT r.region, coalesce((SELECT sum(total) FROM tot t, lastw WHERE t.region = r.region AND t.i > li - 8), 0) / 8.0 AS level
        FROM (SELECT DISTINCT region FROM series) r),
pos AS (SELECT region, i, total FROM tot WHERE total > 0),
npos AS (SELECT region, count(*) AS w FROM pos GROUP BY region),
share AS (SELECT p.region, p.store_id, p.sku, sum(p.units / t.total) / any_value(n.w) AS sh
          FROM pres p JOIN pos t ON t.region = p.region AND t.i = p.i JOIN npos n ON n.region = p.region
          GROUP BY p.region, p.store_id, p.sku),
weeks AS (SELECT unnest(range(1, 5)) AS h)
SELECT s.region, s.store_id, s.sku, CAST(l + to_days(CAST(h * 7 AS INTEGER)) AS DATE) AS week_start,
       lvl.level * coalesce(sh.sh, 0) AS forecast
FROM series s JOIN lvl USING (region) LEFT JOIN share sh ON sh.store_id = s.store_id AND sh.sku = s.sku, weeks, span
