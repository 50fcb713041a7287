SELECT name_orig AS account_id, count(*) AS drain_count, min(step) AS first_drain_step
FROM tx_edges payment
WHERE EXISTS (
    SELECT 1 FROM tx_edges receipt
    WHERE receipt.name_dest = payment.name_orig AND receipt.tx_id <> payment.tx_id
        AND payment.step::BIGINT - receipt.step BETWEEN 0 AND 3
        AND payment.new_balance_orig < receipt.amount * 0.1::DOUBLE
)
GROUP BY name_orig
