-- uses: transfer_cashout_pairs
SELECT account_id, sum(pairs)::BIGINT AS pair_count, count(*) AS cashout_count,
    sum(cashout_amount::DECIMAL(38, 2))::DOUBLE AS cashout_amount
FROM (
    SELECT account_id, cashout_tx_id, cashout_amount, count(*) AS pairs
    FROM transfer_cashout_pairs
    GROUP BY ALL
)
GROUP BY account_id
