linked AS (
  SELECT DISTINCT unnest(regexp_extract_all(html, 'quote\.ashx\?t=([A-Z.\-]+)', 1)) AS symbol FROM market_pages
),
watched AS (
  SELECT DISTINCT upper(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS symbol FROM watchlist_lines
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
universe AS (
  SELECT coalesce(l.symbol, w.symbol) AS symbol, l.symbol IS NOT NULL AS from_pages,
         w.symbol IS NOT NULL AS from_watchlist
  FROM linked l FULL OUTER JOIN watched w ON l.symbol = w.symbol
)
