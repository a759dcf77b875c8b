prod AS (__INPUTS__),
b AS (SELECT * FROM baseline_rows WHERE txn_amount IS NOT NULL AND customer_age IS NOT NULL AND tenure_days IS NOT NULL
      AND channel IS NOT NULL AND country IS NOT NULL AND is_new_customer IS NOT NULL AND device_score IS NOT NULL),
p AS (SELECT * FROM prod WHERE txn_amount IS NOT NULL AND customer_age IS NOT NULL AND tenure_days IS NOT NULL
      AND channel IS NOT NULL AND country IS NOT NULL AND is_new_customer IS NOT NULL AND device_score IS NOT NULL),
nb AS (SELECT count(*) AS n, count(DISTINCT customer_age) AS d_age, count(DISTINCT tenure_days) AS d_ten FROM b),
kinds AS (
    SELECT 'txn_amount' AS f, 'numerical' AS t UNION ALL SELECT 'device_score', 'numerical'
    UNION ALL SELECT 'customer_age', CASE WHEN d_age / n < 0.05 THEN 'categorical' ELSE 'numerical' END FROM nb
    UNION ALL SELECT 'tenure_days', CASE WHEN d_ten / n < 0.05 THEN 'categorical' ELSE 'numerical' END FROM nb
    UNION ALL SELECT 'channel', 'categorical' UNION ALL SELECT 'country', 'categorical'
    UNION ALL SELECT 'is_new_customer', 'categorical'
),
nl AS (
    SELECT 'txn_amount' AS f, 0 AS side, txn_amount AS x FROM b UNION ALL SELECT 'txn_amount', 1, txn_amount FROM p
    UNION ALL SELECT 'device_score', 0, device_score FROM b UNION ALL SELECT 'device_score', 1, device_score FROM p
    UNION ALL SELECT 'customer_age', 0, customer_age FROM b UNION ALL SELECT 'customer_age', 1, customer_age FROM p
    UNION ALL SELECT 'tenure_days', 0, tenure_days FROM b UNION ALL SELECT 'tenure_days', 1, tenure_days FROM p
),
cl AS (
    SELECT 'channel' AS f, 0 AS side, channel AS v FROM b UNION ALL SELECT 'channel', 1, channel FROM p
    UNION ALL SELECT 'country', 0, country FROM b UNION ALL SELECT 'country', 1, country FROM p
    UNION ALL SELECT 'is_new_customer', 0, CAST(is_new_customer AS VARCHAR) FROM b
    UNION ALL SELECT 'is_new_customer', 1, CAST(is_new_customer AS VARCHAR) FROM p
    UNION ALL SELECT 'customer_age', 0, CAST(customer_age AS VARCHAR) FROM b
    UNION ALL SELECT 'customer_age', 1, CAST(customer_age AS VARCHAR) FROM p
    UNION ALL SELECT 'tenure_days', 0, CAST(tenure_days AS VARCHAR) FROM b
    UNION ALL SELECT 'tenure_days', 1, CAST(tenure_days AS VARCHAR) FROM p
)
