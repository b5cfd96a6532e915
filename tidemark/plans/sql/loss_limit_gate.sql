WITH {{_ledger}},
m AS (SELECT * FROM ledger WHERE strategy = 'momentum')
SELECT a.id, a.portfolio, timezone('UTC', a.buy_time) AS buy_time,
  coalesce(sum(b.profit_loss), 0) AS day_pl,
  coalesce(sum(b.profit_loss), 0) / 25000 <= -0.02 AS blocked
FROM m a LEFT JOIN m b
  ON a.portfolio = b.portfolio
 AND CAST(timezone('UTC', b.sell_time) AS DATE) = CAST(timezone('UTC', a.buy_time) AS DATE)
 AND b.sell_time <= a.buy_time
GROUP BY a.id, a.portfolio, a.buy_time
