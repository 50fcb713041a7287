-- uses: feed_transactions, stream_transfer_cashout
SELECT step, count(*) AS tx_count, coalesce(sum(exact_amount), 0)::DOUBLE AS total_amount,
    count(*) FILTER (flagged) AS flagged_count,
    coalesce(sum(exact_amount) FILTER (flagged), 0)::DOUBLE AS flagged_volume
FROM (
    SELECT step, amount::DECIMAL(38, 2) AS exact_amount,
        tx_id IN (SELECT unnest([transfer_tx_id, cashout_tx_id]) FROM stream_transfer_cashout) AS flagged
    FROM feed_transactions
)
WHERE step >= 1
GROUP BY step
