SELECT line_id, list_name, upper(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS symbol
FROM watchlist_lines
WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
