"""Reference SQL (DuckDB dialect) for film counts by market and period."""

_DAY = "j + CAST((7 - isodow(j)) % 7 + (week - 1) * 7 + 2 AS INTEGER)"

MARKET_FILM_COUNTS = f"""
WITH r AS (SELECT film_id, upper(trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS country, week, make_date(year, 1, 1) AS j FROM revenue
), d AS (SELECT film_id, country, {_DAY} AS day FROM r
), m AS (SELECT film_id, country AS market, day FROM d UNION ALL SELECT film_id, NULL, day FROM d
), f AS (SELECT film_id, market, day, day = min(day) OVER (PARTITION BY market, film_id) AS first, year(day) AS y, month(day) AS m,
         CASE WHEN month(day) IN (3, 4, 5) THEN 'Spring' WHEN month(day) IN (6, 7, 8) THEN 'Summer' WHEN month(day) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS s FROM m)
SELECT market AS country, y AS year, s AS season, m AS month, count(DISTINCT film_id) AS films, count(DISTINCT film_id) FILTER (first) AS releases
FROM f GROUP BY GROUPING SETS ((market, y, s, m), (market, y, s), (market, y), (market))
"""
