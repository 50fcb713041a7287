-- uses: dated_transactions, dim_transaction_type, transfer_cashout_tx
SELECT dated_transactions.* EXCLUDE (date), type_key,
    (tx_id IN (SELECT tx_id FROM transfer_cashout_tx))::INT AS transfer_cashout_flag, date
FROM dated_transactions JOIN dim_transaction_type ON type_name = tx_type
