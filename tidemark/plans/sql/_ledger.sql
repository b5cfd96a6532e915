ledger AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY id) AS rn FROM trade_ledger) WHERE rn = 1
)
