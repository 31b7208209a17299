SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (NOT isnan(open)) AS open,
       max(high) FILTER (NOT isnan(high)) AS high, min(low) FILTER (NOT isnan(low)) AS low,
       last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume, count(*)::INT AS bars
FROM ($clean_bars), (VALUES ('week'), ('month')) AS grains(grain)
GROUP BY ALL
