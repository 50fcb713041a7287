-- uses: delivered_lines
WITH parsed AS (
    SELECT file_name, fields,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE)
        END) AS numbers
    FROM delivered_lines
    WHERE fate = 'loaded'
)
SELECT file_name, try_cast(trunc(numbers[1]) AS INT) AS step, fields[2] AS tx_type, numbers[3] AS amount,
    fields[4] AS name_orig, numbers[5] AS old_balance_orig, numbers[6] AS new_balance_orig,
    fields[7] AS name_dest, numbers[8] AS old_balance_dest, numbers[9] AS new_balance_dest
FROM parsed
