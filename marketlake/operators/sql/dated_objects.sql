WITH parsed AS (
  SELECT *, regexp_extract(object_key, '^(\w+)/stocks/year=(\d{4})/month=(\d\d?)/day=(\d\d?)/',
                           ['layer', 'y', 'm', 'd']) AS parts
  FROM lake_objects
  WHERE ends_with(object_key, '.parquet')
)
SELECT object_key, size_bytes, modified_at, parts.layer AS layer,
       try(make_date(parts.y::INT, parts.m::INT, parts.d::INT)) AS date
FROM parsed
