valid_bars AS (
  SELECT * FROM price_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND high >= low AND high >= greatest(open, close) AND low <= least(open, close)
    AND (volume IS NULL OR volume >= 0)
),
curated AS (
  SELECT symbol, interval, ts, open, high, low, close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM valid_bars)
  WHERE rn = 1
)
