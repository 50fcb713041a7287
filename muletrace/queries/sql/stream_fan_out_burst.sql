-- uses: feed_transactions, hourly_receivers
SELECT *
FROM (
    SELECT name_orig AS account_id, step, count(DISTINCT name_dest) AS dest_count,
        (SELECT avg(dest_count) + 3 * stddev_samp(dest_count) FROM hourly_receivers) AS threshold
    FROM feed_transactions
    WHERE step IS NOT NULL
    GROUP BY name_orig, step
)
WHERE dest_count > threshold
