WITH bars AS (
  SELECT symbol, date, close, volume,
         if(isnan(open), NULL, open) AS o, if(isnan(high), NULL, high) AS h,
         if(isnan(low), NULL, low) AS l, if(isnan(adj_close), NULL, adj_close) AS a,
         date IN ($session_dates) AS is_session
  FROM ($clean_bars)
)
SELECT symbol, date, rule, close, volume
FROM bars, LATERAL (VALUES
  ('missing_field', o IS NULL OR h IS NULL OR l IS NULL OR a IS NULL OR volume IS NULL),
  ('nonpositive_price', o <= 0 OR h <= 0 OR l <= 0 OR close <= 0 OR a <= 0),
  ('negative_volume', volume < 0),
  ('high_below_low', h < l),
  ('outside_range', o > h OR o < l OR close > h OR close < l),
  ('off_calendar', NOT is_session)
) AS rules(rule, broken)
WHERE broken
