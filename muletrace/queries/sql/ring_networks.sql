-- uses: dense_community, ring_to_ring_flow
WITH RECURSIVE links AS (
    SELECT from_community AS a, to_community AS b FROM ring_to_ring_flow
    UNION
    SELECT to_community, from_community FROM ring_to_ring_flow
),
reach AS (
    SELECT community_id, community_id AS other FROM dense_community
    UNION
    SELECT community_id, b FROM reach JOIN links ON a = other
),
rings AS (
    SELECT community_id, member_count,
        (SELECT min(other) FROM reach WHERE reach.community_id = ring.community_id) AS network_id,
        (SELECT sum(volume::DECIMAL(38, 2)) FROM ring_to_ring_flow WHERE from_community = community_id) AS sent
    FROM dense_community ring
)
SELECT community_id, network_id, count(*) OVER network AS ring_count,
    (sum(member_count) OVER network)::BIGINT AS account_count,
    coalesce(sum(sent) OVER network, 0)::DOUBLE AS cross_volume
FROM rings
WINDOW network AS (PARTITION BY network_id)
