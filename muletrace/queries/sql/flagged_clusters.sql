-- uses: flagged_accounts, flagged_subgraph
WITH RECURSIVE links AS (
    SELECT name_orig AS a, name_dest AS b FROM flagged_subgraph
    UNION
    SELECT name_dest, name_orig FROM flagged_subgraph
),
reach AS (
    SELECT account_id, account_id AS origin FROM flagged_accounts
    UNION
    SELECT b, origin FROM reach JOIN links ON a = account_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT account_id, min(origin) AS cluster_id FROM reach GROUP BY account_id)
