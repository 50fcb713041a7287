-- uses: complete_transactions
WITH judged AS (
    SELECT tx_id, amount,
        CASE
            WHEN tx_id NOT IN (SELECT tx_id FROM complete_transactions) THEN 'null_field'
            WHEN step < 1 THEN 'no_date'
            ELSE 'exported'
        END AS outcome
    FROM tx_edges
)
SELECT outcome, count(tx_id) AS tx_count, coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS total_amount
FROM (VALUES ('null_field'), ('no_date'), ('exported')) AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
