-- What city_spelling_variants returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH raw AS (
  SELECT city, count(*) AS n, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS folded_city
  FROM subscribers WHERE city IS NOT NULL GROUP BY city
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folded_city ORDER BY n DESC, city COLLATE "C" ASC) AS rk FROM raw
)
SELECT folded_city, count(*)::BIGINT AS variants, sum(n)::BIGINT AS rows,
       max(CASE WHEN rk = 1 THEN city END) AS commonest
FROM ranked GROUP BY folded_city HAVING count(*) >= 2
