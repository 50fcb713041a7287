-- uses: directed_degrees
SELECT direction, count(*) AS account_count, min(degree) FILTER (100 * covered >= 99 * total) AS p99,
    max(degree) AS max_degree, avg(degree) AS mean_degree, stddev_samp(degree) AS stddev_degree
FROM (
    SELECT *, count(*) OVER (PARTITION BY direction ORDER BY degree) AS covered,
        count(*) OVER (PARTITION BY direction) AS total
    FROM directed_degrees
)
GROUP BY direction
