-- uses: feed_transactions
SELECT transfer.tx_id AS transfer_tx_id, cashout.tx_id AS cashout_tx_id, transfer.name_dest AS account_id,
    cashout.step - transfer.step AS step_gap,
    transfer.amount AS transfer_amount, cashout.amount AS cashout_amount
FROM feed_transactions transfer JOIN feed_transactions cashout ON transfer.name_dest = cashout.name_orig
WHERE transfer.tx_type = 'TRANSFER' AND cashout.tx_type = 'CASH_OUT' AND step_gap BETWEEN 0 AND 2
    AND transfer.amount > 0 AND abs(transfer.amount - cashout.amount) / transfer.amount < 0.1::DOUBLE
