WITH RECURSIVE {{_hourly_true_range}},
seed AS (
  SELECT symbol, avg(tr) AS a FROM htr WHERE i BETWEEN 0 AND 13 GROUP BY symbol HAVING count(*) = 14
),
r AS (
  SELECT htr.symbol, htr.i, seed.a FROM htr JOIN seed ON htr.symbol = seed.symbol WHERE htr.i = 13
  UNION ALL
  SELECT htr.symbol, htr.i, (13 * r.a + htr.tr) / 14
  FROM r JOIN htr ON htr.symbol = r.symbol AND htr.i = r.i + 1
),
bars AS (
  SELECT h.symbol, h.ts, h.close, coalesce(r.a, 0) AS atr
  FROM hourly h LEFT JOIN r ON h.symbol = r.symbol AND h.i = r.i
),
positions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, symbol ORDER BY updated_at DESC, position_id DESC) AS rn
    FROM open_positions)
  WHERE rn = 1 AND strategy = 'reversion'
),
hits AS (
  SELECT p.position_id, b.ts, b.close,
    CASE WHEN b.close <= p.entry_price - 2 * b.atr THEN 'Trailing Stop Loss'
         WHEN b.close >= p.entry_price + 3 * b.atr THEN 'Take Profit'
         WHEN b.ts - p.entry_time >= INTERVAL 5 DAY THEN 'Time-based Exit' END AS reason
  FROM positions p JOIN bars b ON b.symbol = p.symbol AND b.ts > p.entry_time
),
first_hit AS (
  SELECT position_id, arg_min(ts, ts) AS ts, arg_min(close, ts) AS close, arg_min(reason, ts) AS reason
  FROM hits WHERE reason IS NOT NULL GROUP BY position_id
)
SELECT p.position_id, p.portfolio, p.symbol, timezone('UTC', f.ts) AS exit_ts, f.close AS exit_price,
       f.reason AS exit_reason
FROM positions p LEFT JOIN first_hit f ON p.position_id = f.position_id
