-- uses: transfer_cashout_pairs, transfer_cashout_pairs_asrun
WITH judged AS (
    SELECT tx_id, is_fraud FROM tx_edges JOIN tx_labels USING (tx_id) WHERE is_fraud IN (0, 1)
),
fired AS (
    SELECT 'transfer_cashout' AS detector, unnest([transfer_tx_id, cashout_tx_id]) AS tx_id
    FROM transfer_cashout_pairs
    UNION
    SELECT 'transfer_cashout_asrun', unnest([transfer_tx_id, cashout_tx_id]) FROM transfer_cashout_pairs_asrun
    UNION
    SELECT 'source_alarm', tx_id FROM tx_labels WHERE is_flagged_fraud = 1
),
counts AS (
    SELECT detector,
        count(*) FILTER (is_fraud = 1) AS true_positives,
        count(*) FILTER (is_fraud = 0) AS false_positives,
        (SELECT count(*) FROM judged WHERE is_fraud = 1) - true_positives AS false_negatives,
        (SELECT count(*) FROM judged WHERE is_fraud = 0) - false_positives AS true_negatives
    FROM (VALUES ('transfer_cashout'), ('transfer_cashout_asrun'), ('source_alarm')) AS detectors (detector)
    LEFT JOIN fired USING (detector)
    LEFT JOIN judged USING (tx_id)
    GROUP BY detector
)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM counts
