-- uses: degrees
SELECT account_id, 'out' AS direction, out_degree AS degree FROM degrees
UNION ALL
SELECT account_id, 'in', in_degree FROM degrees
