-- uses: top_risky_accounts, risk_score, risk_score_explained, transfer_cashout_tx
WITH cases AS (
    SELECT account_id, top.risk_score, coalesce(string_agg(signal, ',' ORDER BY signal), '') AS signals
    FROM top_risky_accounts top LEFT JOIN risk_score_explained USING (account_id)
    WHERE risk_rank <= 3
    GROUP BY ALL
)
SELECT cases.account_id, tx_id, cases.risk_score, signals,
    CASE WHEN name_orig = name_dest THEN 'self' WHEN name_orig = cases.account_id THEN 'out' ELSE 'in' END
        AS direction,
    other.account_id AS counterparty, other.risk_score AS counterparty_score, step, tx_type, amount,
    (tx_id IN (SELECT tx_id FROM transfer_cashout_tx))::INT AS transfer_cashout_flag
FROM cases
JOIN tx_edges ON cases.account_id IN (name_orig, name_dest)
JOIN risk_score other ON other.account_id = if(name_orig = cases.account_id, name_dest, name_orig)
