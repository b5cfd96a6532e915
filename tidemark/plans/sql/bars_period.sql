WITH {{_curated_bars}}
SELECT symbol, interval, timezone('UTC', ts) AS ts, open, high, low, close, adj_close, volume
FROM curated
WHERE interval = '1h'
  AND ts > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 MONTH
  AND ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
