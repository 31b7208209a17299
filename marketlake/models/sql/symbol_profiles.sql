SELECT symbol, avg(ln(price)) AS log_price, avg(ln(1 + greatest(volume, 0))) AS log_volume,
       median(abs(r)) AS typical_move
FROM ($priced_bars)
LEFT JOIN ($log_returns) USING (symbol, date)
GROUP BY symbol
HAVING count(r) >= 20
