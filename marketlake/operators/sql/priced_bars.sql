SELECT *, adj_close AS price
FROM ($clean_bars)
WHERE isfinite(adj_close) AND adj_close > 0
