"""Reference SQL (DuckDB dialect) stating what the catalogue queries return."""

from marquee.plans.revenue_sql import MONTHLY_GROSS

_DIRECTOR = "lower(trim(c.role_in_team)) = 'режиссер'"

FILM_GENRE_LISTS = """
SELECT fg.film_id, string_agg(DISTINCT g.name, ', ' ORDER BY g.name) AS genres,
       CAST(count(DISTINCT g.name) AS INTEGER) AS genre_count
FROM film_genres fg JOIN genres g ON fg.genre_id = g.id
WHERE g.name IS NOT NULL GROUP BY fg.film_id
"""

FILM_DIRECTOR_LISTS = f"""
SELECT c.film_id, string_agg(DISTINCT p.name_local, ', ' ORDER BY p.name_local) AS directors,
       CAST(count(DISTINCT p.name_local) AS INTEGER) AS director_count
FROM credits c JOIN persons p ON c.person_id = p.person_id
WHERE {_DIRECTOR} AND p.name_local IS NOT NULL GROUP BY c.film_id
"""

FILM_CARDS = f"""
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY id) AS rn FROM films) WHERE rn = 1
), g AS ({FILM_GENRE_LISTS}), d AS ({FILM_DIRECTOR_LISTS})
SELECT f.film_id, coalesce(f.name, f.original_name) AS name, f.original_name, f.year, f.country,
       g.genres, coalesce(d.directors, '') AS directors, CAST(f.runtime_min AS VARCHAR) || ' мин' AS runtime
FROM f LEFT JOIN g ON f.film_id = g.film_id LEFT JOIN d ON f.film_id = d.film_id
"""

SEARCH_BY_TITLE = f"""
SELECT * FROM ({FILM_CARDS}) WHERE name ILIKE '%k%' OR original_name ILIKE '%k%'
"""

SEARCH_ALL_FIELDS = f"""
SELECT * FROM ({FILM_CARDS})
WHERE name ILIKE '%k%' OR original_name ILIKE '%k%' OR CAST(year AS VARCHAR) ILIKE '%k%'
   OR country ILIKE '%k%' OR genres ILIKE '%k%' OR directors ILIKE '%k%' OR runtime ILIKE '%k%'
"""

CATALOGUE_GAPS = f"""
WITH ids AS (SELECT DISTINCT film_id FROM films),
d AS ({FILM_DIRECTOR_LISTS}), g AS ({FILM_GENRE_LISTS})
SELECT i.film_id,
       i.film_id NOT IN (SELECT film_id FROM d) AS no_director,
       i.film_id NOT IN (SELECT film_id FROM g) AS no_genre,
       i.film_id NOT IN (SELECT film_id FROM details WHERE film_id IS NOT NULL) AS no_details
FROM ids i
WHERE i.film_id NOT IN (SELECT film_id FROM d) OR i.film_id NOT IN (SELECT film_id FROM g)
   OR i.film_id NOT IN (SELECT film_id FROM details WHERE film_id IS NOT NULL)
"""

PERSON_DUPLICATE_LINKS = """
WITH k AS (
  SELECT id, person_id, lower(trim(name_local)) AS n, birthday FROM persons
  WHERE name_local IS NOT NULL AND birthday IS NOT NULL),
head AS (
  SELECT n, birthday, min(id) AS id_a FROM k GROUP BY n, birthday HAVING count(*) > 1),
head_person AS (
  SELECT h.n, h.birthday, h.id_a, min(k.person_id) AS person_id_a
  FROM head h JOIN k ON k.n = h.n AND k.birthday = h.birthday AND k.id = h.id_a
  GROUP BY h.n, h.birthday, h.id_a)
SELECT h.id_a, k.id AS id_b, h.person_id_a, k.person_id AS person_id_b
FROM head_person h JOIN k ON k.n = h.n AND k.birthday = h.birthday AND k.id > h.id_a
"""

_FILM_GROSS = """
SELECT film_id, sum(g) AS film_gross FROM (
  SELECT film_id, country, max(gross_up_to_date) AS g FROM revenue GROUP BY film_id, country
) GROUP BY film_id
"""

DIRECTOR_GROSS = f"""
WITH names AS (SELECT person_id, min(name_local) AS name_local FROM persons GROUP BY person_id),
dir AS (
  SELECT DISTINCT c.person_id, c.film_id FROM credits c
  WHERE {_DIRECTOR} AND c.person_id IN (SELECT person_id FROM persons)
), fg AS ({_FILM_GROSS})
SELECT dir.person_id, min(names.name_local) AS name_local, count(DISTINCT dir.film_id) AS films,
       CAST(sum(fg.film_gross) AS BIGINT) AS lifetime_gross
FROM dir JOIN names ON dir.person_id = names.person_id LEFT JOIN fg ON dir.film_id = fg.film_id
GROUP BY dir.person_id
"""

COLLECTION_GROSS = f"""
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY id) AS rn FROM collections)
  WHERE rn = 1
), l AS (SELECT DISTINCT collection_id, film_id FROM film_collections), fg AS ({_FILM_GROSS})
SELECT c.collection_id, c.name, count(DISTINCT l.film_id) AS films, CAST(sum(fg.film_gross) AS BIGINT) AS lifetime_gross
FROM c LEFT JOIN l ON c.collection_id = l.collection_id LEFT JOIN fg ON l.film_id = fg.film_id
GROUP BY c.collection_id, c.name
"""

GENRE_SEASONAL_GROSS = f"""
WITH m AS ({MONTHLY_GROSS}),
fg AS (SELECT DISTINCT fg.film_id, g.name AS genre FROM film_genres fg JOIN genres g ON fg.genre_id = g.id
       WHERE g.name IS NOT NULL)
SELECT fg.genre, m.year,
       CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer'
            WHEN month IN (9, 10, 11) THEN 'Autumn' WHEN month IN (12, 1, 2) THEN 'Winter' END AS season,
       CAST(sum(m.monthly_gross) AS BIGINT) AS gross, count(DISTINCT m.film_id) AS films
FROM m JOIN fg ON m.film_id = fg.film_id
GROUP BY ALL
"""
