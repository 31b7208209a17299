SELECT n::INT AS n, symbol, count(*) OVER () AS total FROM ($list_entries) QUALIFY n <= 20
