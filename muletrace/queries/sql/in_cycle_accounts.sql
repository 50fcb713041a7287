-- uses: cycles
SELECT account_id, count(*) AS cycle_count, min(hop_count) AS shortest_cycle
FROM (SELECT unnest(list_distinct(account_ids)) AS account_id, hop_count FROM cycles)
GROUP BY account_id
