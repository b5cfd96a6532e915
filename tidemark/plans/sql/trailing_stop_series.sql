WITH {{_curated_bars}},
positions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, symbol ORDER BY updated_at DESC, position_id DESC) AS rn
    FROM open_positions)
  WHERE rn = 1 AND strategy = 'momentum'
),
b AS (
  SELECT p.position_id, p.portfolio, p.symbol, c.ts, c.close, p.entry_price
  FROM positions p JOIN curated c ON c.symbol = p.symbol AND c.interval = '1d' AND c.ts > p.entry_time
),
h AS (
  SELECT *, greatest(entry_price, max(close) OVER (
    PARTITION BY position_id ORDER BY ts ROWS UNBOUNDED PRECEDING)) AS highest
  FROM b
)
SELECT position_id, portfolio, symbol, timezone('UTC', ts) AS ts, close, highest, 0.95 * highest AS trailing_stop
FROM h
