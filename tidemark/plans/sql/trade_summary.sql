WITH {{_ledger}}
SELECT portfolio, ticker, 100000 + sum(profit_loss) AS final_balance, sum(profit_loss) AS total_profit,
  count(*) AS total_trades, avg(CASE WHEN profit_loss > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
  min(profit_loss) AS worst_trade
FROM ledger GROUP BY portfolio, ticker
