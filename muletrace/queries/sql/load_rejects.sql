-- uses: delivered_lines
SELECT file_name, line_no, fate AS reason, line_text
FROM delivered_lines
WHERE fate NOT IN ('header', 'loaded')
