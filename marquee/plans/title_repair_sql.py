"""Reference SQL (DuckDB dialect) for references found by title: every pair with a common title is listed."""

from marquee.plans.awards_sql import AWARDS_STAGING_CLEAN

TITLE_REFERENCE_REPAIR = rf"""
WITH s AS (
  SELECT * FROM ({AWARDS_STAGING_CLEAN}) WHERE starts_with(const, 'tt')
  AND const NOT IN (SELECT imdb_reference FROM details WHERE imdb_reference IS NOT NULL)
), f AS (SELECT * FROM films WHERE film_id NOT IN (SELECT film_id FROM details WHERE imdb_reference IS NOT NULL)
), r AS (SELECT const, lower(trim(unnest([name, originalName]), E' \t\n\x0b\x0c\r')) AS title FROM s
), t AS (SELECT film_id, lower(trim(unnest([name, original_name]), E' \t\n\x0b\x0c\r')) AS title FROM f
), m AS (SELECT DISTINCT const, film_id FROM r JOIN t USING (title) WHERE title <> ''
), n AS (SELECT *, count(*) OVER (PARTITION BY const) AS films, count(*) OVER (PARTITION BY film_id) AS refs FROM m)
SELECT const, (SELECT count(*) FROM s WHERE s.const = c.const) AS staged_rows, count(n.film_id) AS candidates,
       max(n.film_id) FILTER (films = 1 AND refs = 1) AS film_id
FROM (SELECT DISTINCT const FROM s) c LEFT JOIN n USING (const) GROUP BY const
"""
