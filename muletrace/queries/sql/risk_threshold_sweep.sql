-- uses: risk_score
WITH involved AS (
    SELECT DISTINCT unnest([name_orig, name_dest]) AS account_id
    FROM tx_edges JOIN tx_labels USING (tx_id)
    WHERE is_fraud = 1
)
SELECT threshold::INT AS threshold, count(scores.account_id) AS selected_count,
    count(involved.account_id) AS true_positives,
    true_positives / nullif(selected_count, 0) AS precision_rate,
    true_positives / nullif((SELECT count(*) FROM involved), 0) AS recall_rate
FROM range(0, 101, 5) AS thresholds (threshold)
LEFT JOIN risk_score scores ON scores.risk_score >= threshold
LEFT JOIN involved ON involved.account_id = scores.account_id
GROUP BY threshold
