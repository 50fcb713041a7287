-- uses: ring_members, risk_score, risk_score_explained, cycles, transfer_cashout_tx
WITH alarmed AS (
    SELECT DISTINCT unnest([name_orig, name_dest]) AS account_id
    FROM tx_edges JOIN tx_labels USING (tx_id)
    WHERE is_flagged_fraud = 1
),
cases AS (
    SELECT 'account' AS case_kind, account_id AS case_id, [account_id] AS members FROM alarmed
    UNION ALL
    SELECT 'ring', community_id::VARCHAR, list(account_id)
    FROM ring_members
    WHERE community_id IN (SELECT community_id FROM alarmed JOIN account_nodes USING (account_id))
    GROUP BY community_id
),
described AS (
    SELECT account_id, scores.risk_score, coalesce(string_agg(signal, ',' ORDER BY signal), '') AS signals
    FROM risk_score scores LEFT JOIN risk_score_explained USING (account_id)
    GROUP BY ALL
)
SELECT case_kind, case_id, tx_id,
    CASE WHEN name_orig NOT IN members THEN 'incoming' WHEN name_dest IN members THEN 'internal' ELSE 'outgoing' END
        AS flow,
    name_orig, name_dest, step, tx_type, amount,
    orig.risk_score AS orig_score, orig.signals AS orig_signals,
    dest.risk_score AS dest_score, dest.signals AS dest_signals,
    (tx_id IN (SELECT unnest(tx_ids) FROM cycles))::INT AS in_cycle_flag,
    (tx_id IN (SELECT tx_id FROM transfer_cashout_tx))::INT AS transfer_cashout_flag
FROM cases
JOIN tx_edges ON name_orig IN members OR name_dest IN members
JOIN described orig ON orig.account_id = name_orig
JOIN described dest ON dest.account_id = name_dest
