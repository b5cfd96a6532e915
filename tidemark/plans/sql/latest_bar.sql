WITH {{_curated_bars}}
SELECT symbol, interval, timezone('UTC', ts) AS ts, open, high, low, close, adj_close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY ts DESC) AS rn FROM curated)
WHERE rn = 1
