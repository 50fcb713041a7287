-- uses: feed_transactions
SELECT name_dest AS account_id, count(*) AS in_degree,
    coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS received_amount, max(step) AS last_step
FROM feed_transactions
GROUP BY name_dest
HAVING count(*) > 14
