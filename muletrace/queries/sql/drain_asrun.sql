SELECT name_orig AS account_id, count(*) AS drain_count, min(step) AS first_drain_step
FROM tx_edges payment
WHERE new_balance_orig < 50 AND EXISTS (
    SELECT 1 FROM tx_edges receipt
    WHERE receipt.name_dest = payment.name_orig AND receipt.tx_id <> payment.tx_id
        AND payment.step::BIGINT - receipt.step <= 3
)
GROUP BY name_orig
