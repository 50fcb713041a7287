WITH classified AS (
    SELECT batch_no, tx_id,
        CASE
            WHEN name_orig IS NULL OR name_dest IS NULL THEN 'rejected'
            WHEN tx_id IN (SELECT tx_id FROM tx_edges) THEN 'known'
            ELSE 'new'
        END AS class,
        step < (SELECT max(step) FROM tx_feed earlier WHERE earlier.batch_no < f.batch_no) AS late
    FROM tx_feed f
)
SELECT batch_no, count(*) AS delivered_count, count(*) - count(DISTINCT tx_id) AS repeat_count,
    count(DISTINCT tx_id) FILTER (class = 'rejected') AS rejected_count,
    count(DISTINCT tx_id) FILTER (class = 'known') AS known_count,
    count(DISTINCT tx_id) FILTER (class = 'new') AS new_count,
    count(DISTINCT tx_id) FILTER (class = 'new' AND late) AS late_count
FROM classified
GROUP BY batch_no
