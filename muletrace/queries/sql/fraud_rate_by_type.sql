-- uses: fact_transactions
SELECT tx_type, count(*) AS tx_count, sum(transfer_cashout_flag)::BIGINT AS flagged_count,
    100 * flagged_count / tx_count AS fraud_rate_pct
FROM fact_transactions
GROUP BY tx_type
