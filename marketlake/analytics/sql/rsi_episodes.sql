WITH zoned AS (
  SELECT *, n = max(n) OVER (PARTITION BY symbol) AS is_last,
         CASE WHEN isnan(rsi_14) THEN NULL
              WHEN round(rsi_14, 6) > 70 THEN 'overbought'
              WHEN round(rsi_14, 6) < 30 THEN 'oversold' END AS zone
  FROM ($numbered_silver)
  WHERE n >= 15
), islands AS (
  SELECT *, n - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS island
  FROM zoned
  WHERE zone IS NOT NULL
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, zone, count(*)::INT AS bars,
       if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi, bool_or(is_last) AS ongoing
FROM islands
GROUP BY symbol, zone, island
