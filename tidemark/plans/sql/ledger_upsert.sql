WITH {{_ledger}}
SELECT id, ticker, timezone('UTC', buy_time) AS buy_time, buy_price, timezone('UTC', sell_time) AS sell_time,
  sell_price, profit_loss, profit_loss_percentage, is_paper_trade, portfolio, strategy, quantity, exit_reason
FROM ledger
