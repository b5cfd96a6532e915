WITH {{_series}}
SELECT symbol, interval, timezone('UTC', ts) AS ts,
  CAST((isodow(timezone('UTC', ts)) - 1) AS INTEGER) AS day_of_week,
  CAST(month(timezone('UTC', ts)) AS INTEGER) AS month
FROM series
