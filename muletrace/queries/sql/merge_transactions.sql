-- uses: feed_transactions
SELECT *, NULL::INT AS batch_no FROM tx_edges
UNION ALL
SELECT * FROM feed_transactions WHERE tx_id NOT IN (SELECT tx_id FROM tx_edges)
