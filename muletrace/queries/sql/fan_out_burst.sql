-- uses: hourly_receivers
SELECT *
FROM (
    SELECT *, (SELECT avg(dest_count) + 3 * stddev_samp(dest_count) FROM hourly_receivers) AS threshold
    FROM hourly_receivers
)
WHERE dest_count > threshold
