"""Reference SQL (DuckDB dialect) for competition at release: every pair of films is compared."""

from marquee.plans.revenue_sql import REPORT_DATE

RELEASE_COMPETITION = rf"""
WITH o AS (
  SELECT film_id, upper(trim(country, E' \t\n\x0b\x0c\r')) AS country, min(coalesce(date, {REPORT_DATE})) AS opening_date,
         max(gross_up_to_date) AS gross
  FROM revenue GROUP BY 1, 2
), p AS (
  SELECT a.film_id, a.country, b.film_id AS rival, b.gross,
         EXISTS (SELECT 1 FROM film_genres x JOIN film_genres y USING (genre_id) WHERE x.film_id = a.film_id AND y.film_id = b.film_id) AS alike
  FROM o a JOIN o b ON a.country = b.country AND a.film_id <> b.film_id AND abs(a.opening_date - b.opening_date) <= 14
)
SELECT film_id, country, any_value(opening_date) AS opening_date, count(rival) AS rivals, count(rival) FILTER (alike) AS genre_rivals,
       first(rival ORDER BY p.gross DESC NULLS LAST, rival) AS top_rival, first(p.gross ORDER BY p.gross DESC NULLS LAST, rival) AS top_rival_gross
FROM o LEFT JOIN p USING (film_id, country) GROUP BY film_id, country
"""
