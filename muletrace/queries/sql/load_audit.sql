-- uses: delivered_lines, loaded_records
WITH lines AS (
    SELECT file_name, count(*) AS line_count,
        count(*) FILTER (fate = 'header')::INT AS header_ok,
        count(*) FILTER (fate NOT IN ('header', 'loaded')) AS rejected_count,
        count(*) FILTER (fate = 'loaded') AS loaded_count
    FROM delivered_lines
    GROUP BY file_name
),
records AS (
    SELECT file_name, sum(amount::DECIMAL(38, 2)) AS total,
        count(*) FILTER (
            step IS NULL OR tx_type IS NULL OR amount IS NULL
            OR old_balance_orig IS NULL OR new_balance_orig IS NULL
            OR old_balance_dest IS NULL OR new_balance_dest IS NULL
        ) AS incomplete
    FROM loaded_records
    GROUP BY file_name
)
SELECT lines.*, coalesce(incomplete, 0) AS incomplete_count, coalesce(total, 0)::DOUBLE AS total_amount
FROM lines LEFT JOIN records USING (file_name)
