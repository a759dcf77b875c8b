-- Production feature records: one row per payload record of each distinct input envelope.
WITH env AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY folder) AS rn FROM input_logs) WHERE rn = 1
), body AS (
    SELECT e.*, CASE WHEN e.data IS NOT NULL THEN e.data
                     WHEN e.dataref IS NOT NULL THEN p.content
                     ELSE '[]' END AS payload
    FROM env e LEFT JOIN payload_files p ON e.data IS NULL AND p.path = e.dataref
), parsed AS (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload)
                   THEN json_transform(payload, '[{"txn_amount":"DOUBLE","customer_age":"BIGINT","tenure_days":"BIGINT","channel":"VARCHAR","country":"VARCHAR","is_new_customer":"BOOLEAN","device_score":"DOUBLE"}]')
              END AS recs
    FROM body
), flat AS (
    SELECT coalesce(correlationid, xrequestid) AS correlationid, time, source,
           unnest(recs) AS r, unnest(range(len(recs))) AS idx
    FROM parsed WHERE recs IS NOT NULL AND len(recs) > 0
)
SELECT correlationid, CAST(idx AS INTEGER) AS record_index, correlationid || '_' || CAST(idx AS VARCHAR) AS correlation_key,
       time, source, r.txn_amount, r.customer_age, r.tenure_days, r.channel, r.country, r.is_new_customer,
       r.device_score
FROM flat
