-- uses: flagged_accounts, flagged_subgraph
WITH RECURSIVE links AS (
    SELECT name_orig, name_dest, count(*) OVER (PARTITION BY name_orig) AS sent FROM flagged_subgraph
),
ranks AS (
    SELECT 0 AS iteration, account_id, 0.15::DOUBLE AS pagerank FROM flagged_accounts
    UNION ALL
    SELECT own.iteration + 1, own.account_id, 0.15 + 0.85 * coalesce(sum(sender.pagerank / sent), 0)
    FROM ranks own
    LEFT JOIN links ON name_dest = own.account_id
    LEFT JOIN ranks sender ON sender.account_id = name_orig
    WHERE own.iteration < 20
    GROUP BY own.iteration, own.account_id
)
SELECT account_id, pagerank FROM ranks WHERE iteration = 20
