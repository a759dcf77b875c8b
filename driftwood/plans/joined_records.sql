-- Production input records joined with their prediction records on the record key.
WITH inputs AS (__INPUTS__), preds AS (__PREDICTIONS__)
SELECT i.correlation_key, i.time, i.source, i.txn_amount, i.customer_age, i.tenure_days, i.channel, i.country,
       i.is_new_customer, i.device_score, p.predicted_label, p.predicted_score
FROM inputs i JOIN preds p USING (correlation_key)
