-- uses: directed_degrees, degree_p99
SELECT account_id, direction, degree, mean_degree + 3 * stddev_degree AS threshold
FROM directed_degrees JOIN degree_p99 USING (direction)
WHERE degree > threshold
