WITH found AS (
  SELECT page_id, unnest(regexp_extract_all(html, 'quote\.ashx\?t=([A-Z.\-]+)', 1)) AS symbol
  FROM market_pages
)
SELECT symbol, count(DISTINCT page_id) AS pages FROM found GROUP BY symbol ORDER BY symbol
