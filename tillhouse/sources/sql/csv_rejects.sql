SELECT line_id, delivery_no, source_name, file_name, reason, line_text
FROM judged_lines
WHERE reason IS NOT NULL
