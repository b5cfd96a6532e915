WITH RECURSIVE {{_true_range}},
seed AS (
  SELECT symbol, avg(tr) AS a FROM tr WHERE i BETWEEN 0 AND 13 GROUP BY symbol HAVING count(*) = 14
),
r AS (
  SELECT tr.symbol, tr.i, seed.a FROM tr JOIN seed ON tr.symbol = seed.symbol WHERE tr.i = 13
  UNION ALL
  SELECT tr.symbol, tr.i, (13 * r.a + tr.tr) / 14
  FROM r JOIN tr ON tr.symbol = r.symbol AND tr.i = r.i + 1
),
bars AS (
  SELECT s.symbol, s.ts, s.close, coalesce(r.a, 0) AS atr
  FROM series s LEFT JOIN r ON s.symbol = r.symbol AND s.i = r.i
),
positions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, symbol ORDER BY updated_at DESC, position_id DESC) AS rn
    FROM open_positions)
  WHERE rn = 1 AND strategy = 'momentum'
),
held AS (
  SELECT p.position_id, p.entry_price, p.entry_time, b.ts, b.close, b.atr,
    0.95 * greatest(p.entry_price, max(b.close) OVER (
      PARTITION BY p.position_id ORDER BY b.ts ROWS UNBOUNDED PRECEDING)) AS stop
  FROM positions p JOIN bars b ON b.symbol = p.symbol AND b.ts > p.entry_time
),
hits AS (
  SELECT position_id, ts, close,
    CASE WHEN close <= stop THEN 'Trailing Stop Loss'
         WHEN close >= entry_price + 3 * atr AND ts - entry_time >= INTERVAL 1 HOUR THEN 'Take Profit'
         WHEN ts - entry_time >= INTERVAL 5 DAY THEN 'Time-based Exit' END AS reason
  FROM held
),
first_hit AS (
  SELECT position_id, arg_min(ts, ts) AS ts, arg_min(close, ts) AS close, arg_min(reason, ts) AS reason
  FROM hits WHERE reason IS NOT NULL GROUP BY position_id
)
SELECT p.position_id, p.portfolio, p.symbol, timezone('UTC', f.ts) AS exit_ts, f.close AS exit_price,
       f.reason AS exit_reason
FROM positions p LEFT JOIN first_hit f ON p.position_id = f.position_id
