-- uses: fact_transactions, risk_score
SELECT date, tx_type AS type_name, dayname(date) AS day_of_week, type_key, count(*) AS tx_count,
    sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount,
    sum(fact.transfer_cashout_flag)::BIGINT AS flagged_count,
    sum(sender.risk_score)::BIGINT AS sender_risk_sum, sum(receiver.risk_score)::BIGINT AS receiver_risk_sum
FROM fact_transactions fact
JOIN risk_score sender ON sender.account_id = name_orig
JOIN risk_score receiver ON receiver.account_id = name_dest
GROUP BY ALL
