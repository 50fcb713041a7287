-- uses: cycles, community_transactions, dense_community
WITH hops AS (
    SELECT tx_ids, tx_id, name_orig, exact_amount, from_community AS community_id
    FROM (SELECT tx_ids, unnest(tx_ids) AS tx_id FROM cycles)
    JOIN community_transactions USING (tx_id)
    QUALIFY bool_and(coalesce(from_community = to_community, false)) OVER (PARTITION BY tx_ids)
),
amounts AS (
    SELECT community_id, sum(exact_amount) AS cycled
    FROM (SELECT DISTINCT community_id, tx_id, exact_amount FROM hops)
    GROUP BY community_id
)
SELECT community_id, count(DISTINCT tx_ids) AS cycle_count, count(DISTINCT name_orig) AS members_in_cycles,
    coalesce(max(cycled), 0)::DOUBLE AS cycled_amount
FROM dense_community
LEFT JOIN hops USING (community_id)
LEFT JOIN amounts USING (community_id)
GROUP BY community_id
