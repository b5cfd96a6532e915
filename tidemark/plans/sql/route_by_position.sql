WITH {{_universe}},
portfolios AS (SELECT DISTINCT portfolio FROM open_positions),
held AS (SELECT DISTINCT portfolio, symbol FROM open_positions),
pairs AS (
  SELECT p.portfolio, u.symbol FROM portfolios p CROSS JOIN universe u
  UNION
  SELECT portfolio, symbol FROM held
)
SELECT pairs.portfolio, pairs.symbol,
  pairs.symbol IN (SELECT symbol FROM universe) AS in_universe,
  CASE WHEN h.symbol IS NOT NULL THEN 'exit' ELSE 'entry' END AS route
FROM pairs LEFT JOIN held h ON pairs.portfolio = h.portfolio AND pairs.symbol = h.symbol
