-- uses: degrees
SELECT account_id, in_degree, (in_degree > 14)::INT AS fan_in_flag,
    row_number() OVER (ORDER BY in_degree DESC, account_id)::INT AS degree_rank
FROM degrees
QUALIFY degree_rank <= 500
