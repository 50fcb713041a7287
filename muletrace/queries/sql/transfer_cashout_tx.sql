-- uses: transfer_cashout_pairs
SELECT tx_id, tx_type, step, amount, count(*) AS pair_count
FROM (SELECT unnest([transfer_tx_id, cashout_tx_id]) AS tx_id FROM transfer_cashout_pairs)
JOIN tx_edges USING (tx_id)
GROUP BY ALL
