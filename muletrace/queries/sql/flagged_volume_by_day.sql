-- uses: fact_transactions
SELECT date, count(*) AS flagged_count, sum(amount::DECIMAL(38, 2))::DOUBLE AS flagged_volume
FROM fact_transactions
WHERE transfer_cashout_flag = 1
GROUP BY date
