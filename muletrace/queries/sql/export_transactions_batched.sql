-- uses: complete_transactions
SELECT (place - 1) // 25000 + 1 AS batch_no, count(*) AS row_count, max(place) AS total_rows,
    max(tx_id) AS last_cursor, max(step) AS max_step, sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount
FROM (SELECT *, row_number() OVER (ORDER BY tx_id) AS place FROM complete_transactions)
GROUP BY batch_no
