-- Purchases with the user's latest view and click values at or before each purchase.
WITH e AS (SELECT DISTINCT * FROM events),
o AS (SELECT *, row_number() OVER () AS r FROM e WHERE event_type = 'purchase'),
known AS (SELECT o.r, k.event_type, k.value FROM o JOIN e k ON k.user_id = o.user_id AND k.ts <= o.ts AND k.event_type IN ('view', 'click')
          QUALIFY row_number() OVER (PARTITION BY o.r, k.event_type ORDER BY k.ts DESC, k.event_id DESC, k.value DESC NULLS LAST) = 1)
SELECT o.event_id, o.user_id, o.ts, v.value AS view_value, c.value AS click_value
FROM o LEFT JOIN known v ON v.r = o.r AND v.event_type = 'view' LEFT JOIN known c ON c.r = o.r AND c.event_type = 'click'
