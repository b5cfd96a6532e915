WITH {{_ledger}},
e AS (
  SELECT *, profit_loss_percentage / 100 AS r,
    sum(profit_loss) OVER (PARTITION BY portfolio ORDER BY sell_time, ticker, id ROWS UNBOUNDED PRECEDING) AS equity
  FROM ledger
)
SELECT portfolio, count(*) AS total_trades,
  avg(CASE WHEN profit_loss > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
  avg(r) AS avg_return,
  CASE WHEN count(r) >= 2 AND stddev_samp(r) > 0 THEN sqrt(252) * avg(r) / stddev_samp(r) END AS sharpe,
  min(equity) / 25000 * 100 AS equity_low_pct
FROM e GROUP BY portfolio
