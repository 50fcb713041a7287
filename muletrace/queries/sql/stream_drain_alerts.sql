-- uses: feed_transactions
SELECT tx_id, name_orig AS account_id, step, new_balance_orig
FROM feed_transactions payment
WHERE EXISTS (
    SELECT 1 FROM feed_transactions receipt
    WHERE receipt.name_dest = payment.name_orig AND receipt.tx_id <> payment.tx_id
        AND payment.step::BIGINT - receipt.step BETWEEN 0 AND 3
        AND payment.new_balance_orig < receipt.amount * 0.1::DOUBLE
)
