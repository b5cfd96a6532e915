SELECT fetch_id, symbol, interval, timezone('UTC', ts) AS ts, timezone('UTC', fetched_at) AS fetched_at,
  CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN high < low THEN 'high_below_low'
    WHEN high < greatest(open, close) OR low > least(open, close) THEN 'outside_range'
    WHEN volume < 0 THEN 'negative_volume'
  END AS reason
FROM price_bars
WHERE (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
   OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
   OR high < low OR high < greatest(open, close) OR low > least(open, close)
   OR volume < 0
