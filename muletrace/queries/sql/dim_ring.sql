-- uses: rings_by_volume, dense_community, ring_members, risk_score, fact_transactions, community_transactions
WITH inside AS (
    SELECT from_community AS community_id, count(*) AS fact_count, sum(exact_amount) AS fact_amount
    FROM community_transactions
    WHERE from_community = to_community AND tx_id IN (SELECT tx_id FROM fact_transactions)
    GROUP BY from_community
),
riskiest AS (
    SELECT community_id, max(risk_score) AS max_risk_score
    FROM ring_members JOIN risk_score USING (account_id)
    GROUP BY community_id
)
SELECT community_id, member_count, internal_count, internal_amount, outgoing_amount, volume_rank, max_risk_score,
    coalesce(fact_count, 0) AS fact_count, coalesce(fact_amount, 0)::DOUBLE AS fact_amount
FROM rings_by_volume
JOIN (SELECT community_id, outgoing_amount FROM dense_community) USING (community_id)
JOIN riskiest USING (community_id)
LEFT JOIN inside USING (community_id)
