-- uses: dated_transactions, stream_fact_export
SELECT date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount
FROM (
    SELECT date, amount, false AS added FROM dated_transactions
    UNION ALL
    SELECT date, amount, true FROM stream_fact_export WHERE tx_id NOT IN (SELECT tx_id FROM tx_edges)
)
GROUP BY date
