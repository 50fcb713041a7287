-- uses: directed_degrees, degree_p99
SELECT account_id, degree AS out_degree, p99
FROM directed_degrees JOIN degree_p99 USING (direction)
WHERE direction = 'out' AND degree > p99
