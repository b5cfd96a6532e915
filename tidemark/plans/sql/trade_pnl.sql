WITH {{_ledger}}
SELECT id, ticker, sell_price - buy_price AS per_share,
  (sell_price - buy_price) / buy_price * 100 AS pct,
  (sell_price - buy_price) * quantity AS total,
  coalesce(abs((sell_price - buy_price) * quantity - profit_loss)
           <= 1e-6 * greatest(1, abs((sell_price - buy_price) * quantity)), false) AS matches
FROM ledger
