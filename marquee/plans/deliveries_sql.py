"""Reference SQL (DuckDB dialect) for loads in two deliveries.

A record with a natural key is stored once, by the first delivery that holds the key.
"""

_SOUND_FILMS = """
s AS (
  SELECT id, film_id, year, lower(original_name) AS n, runtime_min AS r FROM films
  WHERE original_name IS NOT NULL AND country IS NOT NULL AND runtime_min IS NOT NULL AND year BETWEEN 1901 AND 2155
    AND length(coalesce(name, original_name)) <= 120 AND length(original_name) <= 120 AND length(country) <= 100
)"""


def _links(table: str) -> str:
    return f"(SELECT count(*) FROM {table} l JOIN k USING (film_id) WHERE k.source_id = t.source_id)"


CATALOGUE_DELIVERIES_LOAD = f"""
WITH {_SOUND_FILMS}, u AS (
  SELECT min(id) AS source_id, CASE WHEN year < 2020 THEN 1 ELSE 2 END AS delivery, n, year, r FROM s GROUP BY n, year, r
), t AS (
  SELECT *, row_number() OVER (ORDER BY delivery, source_id) AS id FROM u
), k AS (
  SELECT s.film_id, t.source_id FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY id) = 1) s
  JOIN t ON s.n = t.n AND s.year = t.year AND s.r = t.r
)
SELECT source_id, delivery, id, 'ff' || lpad(CAST(id AS VARCHAR), 8, '0') AS film_id,
       {_links("film_genres")} AS genre_links, {_links("credits")} AS credits, {_links("film_collections")} AS collection_links
FROM t
"""

PEOPLE_DELIVERIES_LOAD = """
WITH s AS (
  SELECT id, person_id, lower(name_local) AS n, birthday AS b FROM persons
  WHERE name_local IS NOT NULL AND name_eng IS NOT NULL AND length(name_local) <= 120 AND length(name_eng) <= 120
    AND coalesce(length(birth_place), 0) <= 160 AND coalesce(length(imdb_reference), 0) <= 10
), u AS (
  SELECT min(id) AS source_id, 1 AS delivery, n, b FROM s WHERE b IS NOT NULL GROUP BY n, b
  UNION ALL SELECT id, 2, n, b FROM s WHERE b IS NULL
), t AS (
  SELECT *, row_number() OVER (ORDER BY delivery, source_id) AS id FROM u
), k AS (
  SELECT s.person_id, t.source_id
  FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY id) = 1) s
  JOIN t ON CASE WHEN s.b IS NULL THEN s.id = t.source_id ELSE s.n = t.n AND s.b = t.b END
)
SELECT source_id, delivery, id, 'pp' || lpad(CAST(id AS VARCHAR), 8, '0') AS person_id,
       (SELECT count(*) FROM credits c JOIN k USING (person_id) WHERE k.source_id = t.source_id) AS credits
FROM t
"""

REVENUE_DELIVERIES_LOAD = """
WITH s AS (
  SELECT *, CASE WHEN created_at >= TIMESTAMP '2024-01-01' THEN 2 ELSE 1 END AS delivery FROM revenue
  WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
    AND country IS NOT NULL AND gross_profit >= 0 AND gross_up_to_date >= 0
    AND coalesce(year, 2000) BETWEEN 1901 AND 2155 AND coalesce(week, 0) >= 0 AND coalesce(screens, 0) >= 0
    AND coalesce(viewers, 0) >= 0 AND coalesce(days_in_theaters, 0) >= 0 AND coalesce(weeks_in_theaters, 0) >= 0
    AND coalesce(length(currency), 0) <= 3
)
SELECT id AS source_id, delivery, row_number() OVER (ORDER BY delivery, id) AS id, film_id, country, year, week, date,
       dayname(date) AS day_of_week, gross_profit, gross_up_to_date, created_at, updated_at
FROM s
"""

FILM_FACTS_DELIVERIES_LOAD = """
WITH a AS (SELECT unnest(['0+', '6+', '12+', '16+', '18+']) AS age),
m AS (SELECT unnest(['G', 'PG', 'PG-13', 'R', 'NC-17', 'NR']) AS mpaa),
o AS (SELECT DISTINCT film_id FROM films WHERE year < 2020
), v AS (
  SELECT film_id, lower(imdb_reference) AS ref, film_id IN (SELECT film_id FROM o WHERE film_id IS NOT NULL) AS early
  FROM details LEFT JOIN a ON lower(age) = lower(age_rating) LEFT JOIN m ON lower(mpaa) = lower(mpaa_rating)
  WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
    AND (age_rating IS NULL OR age IS NOT NULL) AND (mpaa_rating IS NULL OR mpaa IS NOT NULL)
    AND coalesce(budget, 0) >= 0 AND coalesce(length(studio), 0) <= 150 AND coalesce(length(budget_currency), 0) <= 3
    AND coalesce(length(imdb_reference), 0) <= 10
), d AS (
  SELECT film_id, CASE WHEN early THEN 1 ELSE 2 END AS delivery FROM v
  QUALIFY ref IS NULL OR row_number() OVER (PARTITION BY ref ORDER BY early DESC, film_id) = 1
), g AS (
  SELECT 'genres' AS t, id, CAST(id AS VARCHAR) AS k, name, id IN (SELECT genre_id FROM film_genres JOIN o USING (film_id)) AS early
  FROM genres WHERE coalesce(length(name), 0) <= 100
  UNION ALL
  SELECT 'collections', id, collection_id, name, collection_id IN (SELECT collection_id FROM film_collections JOIN o USING (film_id))
  FROM collections WHERE length(name) <= 255
), s AS (
  SELECT *, CASE WHEN early THEN 1 ELSE 2 END AS delivery, row_number() OVER (PARTITION BY t ORDER BY early DESC, id) AS new
  FROM g WHERE early OR NOT EXISTS (SELECT 1 FROM g e WHERE e.early AND e.t = g.t AND e.name IS NOT DISTINCT FROM g.name)
), own AS (SELECT t, k, arg_min(new, id) AS new FROM s GROUP BY t, k
), named AS (SELECT t, name, min(new) AS new FROM s GROUP BY t, name
), firsts AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY t, k ORDER BY id) = 1
), keys AS (
  SELECT f.t, f.k, coalesce(own.new, named.new) AS new
  FROM firsts f LEFT JOIN own ON own.t = f.t AND own.k = f.k LEFT JOIN named ON named.t = f.t AND named.name IS NOT DISTINCT FROM f.name
), l AS (
  SELECT 'genres' AS t, CAST(genre_id AS VARCHAR) AS k, film_id FROM film_genres UNION ALL SELECT 'collections', collection_id, film_id FROM film_collections
), n AS (SELECT t, new, count(*) AS links FROM l JOIN keys USING (t, k) WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL) GROUP BY t, new)
SELECT 'details' AS table_name, film_id AS source_key, delivery, film_id AS record_key, CAST(NULL AS BIGINT) AS links FROM d
UNION ALL
SELECT t, CAST(id AS VARCHAR), delivery, CASE t WHEN 'genres' THEN CAST(new AS VARCHAR) ELSE 'cc' || lpad(CAST(new AS VARCHAR), 8, '0') END, coalesce(links, 0)
FROM s LEFT JOIN n USING (t, new)
"""

AWARDS_ARCHIVE_DELIVERIES_LOAD = """
WITH o AS (SELECT DISTINCT award_id FROM nominations WHERE year < 2020
), c AS (
  SELECT id, event_id, event_id IN (SELECT award_id FROM o WHERE award_id IS NOT NULL) AS early, lower(event_name) AS e,
         coalesce('=' || lower(event_award_name), '') AS a, lower(coalesce(category, event_award_name)) AS c
  FROM award_categories
  WHERE length(event_name) <= 255 AND length(coalesce(category, event_award_name)) <= 255 AND coalesce(length(event_award_name), 0) <= 255
), u AS (SELECT e, a, c, row_number() OVER (ORDER BY NOT bool_or(early), coalesce(min(id) FILTER (early), min(id))) AS new FROM c GROUP BY e, a, c
), k AS (SELECT event_id AS award_id, 'ee' || lpad(CAST(new AS VARCHAR), 8, '0') AS award
         FROM (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY id) = 1) JOIN u USING (e, a, c)
), n AS (
  SELECT n.id AS source_id, film_id, year, award, lower(award_result) AS r, person_id, year < 2020 AS early
  FROM nominations n JOIN k USING (award_id)
  WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
    AND (person_id IS NULL OR person_id IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL))
    AND year BETWEEN 1901 AND 2155 AND (award_result IS NULL OR lower(award_result) IN ('nominee', 'winner'))
), s AS (
  SELECT * FROM n QUALIFY person_id IS NULL OR row_number() OVER (PARTITION BY film_id, year, award, person_id ORDER BY source_id) = 1
), i AS (SELECT *, row_number() OVER (ORDER BY early DESC, source_id) AS id FROM s)
SELECT source_id, CASE WHEN early THEN 1 ELSE 2 END AS delivery, id, 'ec' || lpad(CAST(id AS VARCHAR), 8, '0') AS nomination_id,
       film_id, year, award AS award_id, upper(r[1]) || r[2:] AS award_result, person_id
FROM i
"""
