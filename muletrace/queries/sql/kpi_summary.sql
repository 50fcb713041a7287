-- uses: fact_transactions, risk_threshold, dense_community
SELECT (SELECT count(*) FROM fact_transactions) AS total_transactions, total_accounts, high_risk_accounts,
    (SELECT count(*) FROM dense_community) AS rings_detected,
    (
        SELECT coalesce(sum(amount::DECIMAL(38, 2)), 0) FROM fact_transactions WHERE transfer_cashout_flag = 1
    )::DOUBLE AS flagged_volume
FROM risk_threshold
