"""Reference SQL (DuckDB dialect) for the batch loads and the key maintenance jobs."""

from marquee import schemas
from marquee.plans.quality import row_key_column


def _key(prefix: str, expr: str) -> str:
    return f"'{prefix}' || lpad(CAST({expr} AS VARCHAR), 8, '0')"


FILMS_INGEST = f"""
WITH f AS (
  SELECT id AS source_id, coalesce(name, original_name) AS name, original_name, year, country, runtime_min
  FROM films
), v AS (
  SELECT * FROM f
  WHERE original_name IS NOT NULL AND year IS NOT NULL AND country IS NOT NULL AND runtime_min IS NOT NULL
    AND year BETWEEN 1901 AND 2155 AND length(name) <= 120 AND length(original_name) <= 120
    AND length(country) <= 100
), u AS (
  SELECT * FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v w WHERE lower(w.original_name) = lower(v.original_name) AND w.year = v.year
      AND w.runtime_min = v.runtime_min AND w.source_id < v.source_id)
), n AS (SELECT *, row_number() OVER (ORDER BY source_id) AS id FROM u)
SELECT source_id, id, {_key('ff', 'id')} AS film_id, name, original_name, year, country, runtime_min FROM n
"""

PERSONS_INGEST = f"""
WITH v AS (
  SELECT id AS source_id, name_local, name_eng, birthday, birth_place, imdb_reference FROM persons
  WHERE name_local IS NOT NULL AND name_eng IS NOT NULL AND length(name_local) <= 120
    AND length(name_eng) <= 120 AND coalesce(length(birth_place) <= 160, true)
    AND coalesce(length(imdb_reference) <= 10, true)
), u AS (
  SELECT * FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v w WHERE lower(w.name_local) = lower(v.name_local) AND w.birthday = v.birthday
      AND w.source_id < v.source_id)
), n AS (SELECT *, row_number() OVER (ORDER BY source_id) AS id FROM u)
SELECT source_id, id, {_key('pp', 'id')} AS person_id, name_local, name_eng, birthday, birth_place, imdb_reference
FROM n
"""

CREDITS_INGEST = """
WITH v AS (
  SELECT * FROM credits
  WHERE film_id IS NOT NULL AND person_id IS NOT NULL
    AND film_id IN (SELECT film_id FROM films) AND person_id IN (SELECT person_id FROM persons)
    AND coalesce(length(role_in_team) <= 120, true) AND coalesce(length(role_in_film) <= 150, true)
)
SELECT id AS source_id, row_number() OVER (ORDER BY id) AS id, film_id, person_id, role_in_team, role_in_film
FROM v
"""

_MAPPING = """
WITH k AS (
  SELECT id, film_id, lower(original_name) AS n, year AS y, runtime_min AS r FROM films
  WHERE original_name IS NOT NULL AND year IS NOT NULL AND runtime_min IS NOT NULL
), s AS (SELECT n, y, r, arg_min(film_id, id) AS new_film_id, min(id) AS first FROM k GROUP BY n, y, r)
SELECT k.film_id AS old_film_id, min(s.new_film_id) AS new_film_id
FROM k JOIN s ON k.n = s.n AND k.y = s.y AND k.r = s.r
WHERE k.id <> s.first AND k.film_id <> s.new_film_id
GROUP BY k.film_id
"""

# Children every delivery carries (optional tables read as empty in the jobs).
_DELIVERED_CHILDREN = [t for t in schemas.FILM_CHILDREN if t not in schemas.OPTIONAL_TABLES]

FILM_DEDUPE_CASCADE = f"WITH m AS ({_MAPPING})\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(c.{row_key_column(t)} AS VARCHAR) AS row_key, m.old_film_id, m.new_film_id "
    f"FROM {t} c JOIN m ON c.film_id = m.old_film_id"
    for t in _DELIVERED_CHILDREN)

_REFS = " UNION ALL ".join(f"SELECT film_id FROM {t}" for t in _DELIVERED_CHILDREN)

FILM_DELETE_GUARD = f"""
WITH req AS (SELECT id, film_id FROM films WHERE NOT (year BETWEEN 1901 AND 2155)),
refs AS ({_REFS}),
c AS (SELECT film_id, count(*) AS n FROM refs WHERE film_id IN (SELECT film_id FROM req) GROUP BY film_id)
SELECT req.id, req.film_id, coalesce(c.n, 0) > 0 AS blocked, coalesce(c.n, 0) AS referencing_rows
FROM req LEFT JOIN c ON req.film_id = c.film_id
"""

ASSIGN_FILM_KEYS = f"""
SELECT old_id, id, {_key('ff', 'id')} AS film_id
FROM (SELECT id AS old_id, row_number() OVER (ORDER BY id) AS id FROM films)
"""
