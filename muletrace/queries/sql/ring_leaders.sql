-- uses: ring_members, pagerank_flagged
SELECT community_id, first(account_id ORDER BY round(pagerank, 9) DESC, account_id) AS leader_id,
    max(pagerank) AS top_pagerank, max(pagerank) / sum(pagerank) AS pagerank_share
FROM ring_members JOIN pagerank_flagged USING (account_id)
GROUP BY community_id
