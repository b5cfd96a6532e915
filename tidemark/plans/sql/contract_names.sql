WITH {{_curated_bars}},
s AS (SELECT DISTINCT symbol FROM curated)
SELECT s.symbol, coalesce(c.name, s.symbol) AS name, c.name IS NOT NULL AS is_contract
FROM s LEFT JOIN contract_specs c ON s.symbol = c.symbol
