-- uses: directed_degrees, degree_p99
SELECT account_id, degree AS in_degree, p99
FROM directed_degrees JOIN degree_p99 USING (direction)
WHERE direction = 'in' AND degree > p99
