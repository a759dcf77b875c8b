-- The first 100 items per dataset in id order, or the smallest dataset's size when 100 exceeds any dataset.
WITH sized AS (SELECT dataset, count(*) AS n FROM bench_items GROUP BY dataset),
want AS (SELECT CASE WHEN max(n) FILTER (WHERE 100 > n) IS NOT NULL THEN min(n) ELSE 100 END AS k FROM sized),
ranked AS (SELECT dataset, item_id, row_number() OVER (PARTITION BY dataset ORDER BY item_id) - 1 AS pos FROM bench_items)
SELECT dataset, CAST(pos AS INTEGER) AS sample_pos, item_id FROM ranked, want WHERE pos < k
