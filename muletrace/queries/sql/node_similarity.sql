-- uses: similar_senders
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, similar_id)::INT AS similar_rank
FROM similar_senders
QUALIFY similar_rank <= 10
