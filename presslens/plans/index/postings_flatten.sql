SELECT line_id, (generate_subscripts(records, 1) - 1)::INT AS record_idx, unnest(records) AS record
FROM (SELECT line_id, list_filter(string_split(line, chr(9)), lambda r: r <> '') AS records FROM posting_lines)
