WITH header AS (
    SELECT 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,'
        || 'isFraud,isFlaggedFraud' AS expected
),
accepted AS (
    SELECT file_name FROM csv_lines WHERE line_no = 1 AND line_text = (SELECT expected FROM header)
)
SELECT file_name, line_no, line_text,
    list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) AS fields,
    CASE
        WHEN file_name NOT IN (SELECT file_name FROM accepted) THEN 'bad_header'
        WHEN line_no = 1 THEN 'header'
        WHEN replace(line_text, ' ', '') = '' THEN 'blank'
        WHEN line_text = (SELECT expected FROM header) THEN 'repeated_header'
        WHEN len(fields) <> 11 THEN 'field_count'
        WHEN fields[4] IS NULL OR fields[7] IS NULL THEN 'missing_account'
        ELSE 'loaded'
    END AS fate
FROM csv_lines
