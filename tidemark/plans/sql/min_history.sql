WITH {{_curated_bars}}
SELECT symbol, interval, count(*) AS bars FROM curated GROUP BY symbol, interval HAVING count(*) >= 100
