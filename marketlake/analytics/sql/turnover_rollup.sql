WITH traded AS (
  SELECT unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period, symbol,
         close * volume AS value
  FROM ($clean_bars)
  WHERE isfinite(close) AND close > 0 AND volume > 0
), per_symbol AS (
  SELECT period, symbol, count(*) AS n, sum(value ORDER BY value) AS total FROM traded GROUP BY ALL
)
SELECT period, sum(n)::BIGINT AS bars, count(*) AS symbols, sum(total) AS turnover,
       first(symbol ORDER BY total DESC, symbol) AS top_symbol, max(total) / sum(total) AS top_share
FROM per_symbol
GROUP BY period
