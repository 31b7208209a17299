WITH texts AS (
  SELECT symbol, bar_time, trim(volume) AS volume_text,
         regexp_extract(
           trim(bar_time), '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\z', ['y', 'm', 'd']
         ) AS parts,
         [open_price, high_price, low_price, close_price, adj_close, volume, dividends,
          stock_splits] AS fields,
         [CASE WHEN regexp_full_match(
                      trim(x), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN')
               THEN try_cast(trim(x) AS DOUBLE) END
          FOR x IN fields] AS numbers
  FROM bronze_text
)
SELECT try(make_date(parts.y::INT, coalesce(nullif(parts.m, '')::INT, 1),
                     coalesce(nullif(parts.d, '')::INT, 1))) AS bar_time,
       symbol, numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       numbers[5] AS adj_close,
       CASE WHEN regexp_full_match(volume_text, '[+-]?\d+') THEN try_cast(volume_text AS BIGINT)
            ELSE try_cast(trunc(numbers[6]) AS BIGINT) END AS volume,
       numbers[7] AS dividends, numbers[8] AS stock_splits,
       list_count(list_append(fields, texts.bar_time)) AS fields_given
FROM texts
