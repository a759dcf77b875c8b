-- The first floor(0.8 n) items in id order train, the rest validate.
SELECT item_id, CASE WHEN row_number() OVER (ORDER BY item_id) - 1 < floor(0.8 * count(*) OVER ()) THEN 'train'
                     ELSE 'validation' END AS split_name
FROM bench_items
