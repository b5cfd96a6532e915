WITH {{_curated_bars}},
w AS (
  SELECT * FROM curated
  WHERE interval = '1d'
    AND ts > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 MONTH
    AND ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT symbol, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
  (arg_max(close, ts) / arg_min(close, ts) - 1) * 100 AS period_return
FROM w GROUP BY symbol
