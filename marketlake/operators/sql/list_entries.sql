SELECT row_number() OVER (ORDER BY list_pos) AS n, symbol FROM listings WHERE symbol IS NOT NULL
