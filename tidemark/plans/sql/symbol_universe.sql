WITH {{_universe}}
SELECT symbol, from_pages, from_watchlist FROM universe
