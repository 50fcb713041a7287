-- uses: feed_transactions, first_pass_flags
SELECT account_id, count(*) AS bad_neighbors
FROM (
    SELECT name_orig AS account_id, name_dest AS partner FROM feed_transactions
    UNION
    SELECT name_dest, name_orig FROM feed_transactions
)
WHERE account_id NOT IN (SELECT account_id FROM first_pass_flags)
    AND partner IN (SELECT account_id FROM first_pass_flags)
GROUP BY account_id
HAVING count(*) >= 2
