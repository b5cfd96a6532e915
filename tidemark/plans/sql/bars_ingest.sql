WITH {{_curated_bars}}
SELECT symbol, interval, timezone('UTC', ts) AS ts, open, high, low, close, adj_close, volume,
       timezone('UTC', fetched_at) AS fetched_at
FROM curated
