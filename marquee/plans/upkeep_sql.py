"""Reference SQL (DuckDB dialect) for loads of details, groups and archived awards, and for upkeep."""


def _key(prefix: str) -> str:
    return f"'{prefix}' || lpad(CAST(id AS VARCHAR), 8, '0')"


DETAILS_INGEST = """
WITH a AS (SELECT unnest(['0+', '6+', '12+', '16+', '18+']) AS age),
m AS (SELECT unnest(['G', 'PG', 'PG-13', 'R', 'NC-17', 'NR']) AS mpaa),
v AS (
  SELECT d.* REPLACE (age AS age_rating, mpaa AS mpaa_rating)
  FROM details d LEFT JOIN a ON lower(age) = lower(age_rating) LEFT JOIN m ON lower(mpaa) = lower(mpaa_rating)
  WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
    AND (age_rating IS NULL OR age IS NOT NULL) AND (mpaa_rating IS NULL OR mpaa IS NOT NULL)
    AND coalesce(budget, 0) >= 0 AND coalesce(length(studio), 0) <= 150 AND coalesce(length(budget_currency), 0) <= 3
    AND coalesce(length(imdb_reference), 0) <= 10
)
SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM v w WHERE w.film_id < v.film_id AND lower(w.imdb_reference) = lower(v.imdb_reference))
"""

FILM_GROUPS_INGEST = f"""
WITH g AS (
  SELECT id AS source_id, row_number() OVER (ORDER BY id) AS id, name FROM genres WHERE coalesce(length(name), 0) <= 100
), c AS (
  SELECT id AS source_id, collection_id, row_number() OVER (ORDER BY id) AS id, name FROM collections WHERE length(name) <= 255
), fg AS (SELECT * FROM film_genres WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
), fc AS (SELECT * FROM film_collections WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL))
SELECT 'genres' AS table_name, source_id, id, CAST(NULL AS VARCHAR) AS record_key, name,
       CASE WHEN id = (SELECT min(id) FROM g o WHERE o.source_id = g.source_id)
            THEN (SELECT count(*) FROM fg WHERE genre_id = g.source_id) ELSE 0 END AS links FROM g
UNION ALL
SELECT 'collections', source_id, id, {_key('cc')}, name,
       CASE WHEN id = (SELECT min(id) FROM c o WHERE o.collection_id = c.collection_id)
            THEN (SELECT count(*) FROM fc WHERE fc.collection_id = c.collection_id) ELSE 0 END FROM c
"""

AWARDS_ARCHIVE_INGEST = f"""
WITH f AS (
  SELECT * REPLACE (coalesce(category, event_award_name) AS category) FROM award_categories
), v AS (
  SELECT * FROM f WHERE length(event_name) <= 255 AND length(category) <= 255 AND coalesce(length(event_award_name), 0) <= 255
), c AS (
  SELECT event_id AS incoming, id AS source_id, row_number() OVER (ORDER BY id) AS id FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v w WHERE w.id < v.id AND lower(w.event_name) = lower(v.event_name)
      AND lower(w.event_award_name) = lower(v.event_award_name) AND lower(w.category) = lower(v.category))
), k AS (SELECT incoming, {_key('ee')} AS award FROM c QUALIFY row_number() OVER (PARTITION BY incoming ORDER BY source_id) = 1
), n AS (
  SELECT n.*, award FROM nominations n JOIN k ON n.award_id = k.incoming
  WHERE film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
    AND (person_id IS NULL OR person_id IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL))
    AND coalesce(year, 2000) BETWEEN 1901 AND 2155
    AND (award_result IS NULL OR lower(award_result) IN ('nominee', 'winner'))
), u AS (
  SELECT id AS source_id, row_number() OVER (ORDER BY id) AS id, film_id, year, award, lower(award_result) AS r, person_id
  FROM n WHERE NOT EXISTS (
    SELECT 1 FROM n o WHERE o.id < n.id AND o.film_id = n.film_id AND o.year = n.year AND o.award_id = n.award_id
      AND o.person_id = n.person_id)
)
SELECT source_id, id, {_key('ec')} AS nomination_id, film_id, year, award AS award_id,
       upper(r[1]) || r[2:] AS award_result, person_id
FROM u
"""

PERSON_DEDUPE_CASCADE = r"""
WITH p AS (
  SELECT id, person_id, lower(trim(name_local, E' \t\n\x0b\x0c\r')) AS n, birthday FROM persons WHERE person_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY id) = 1
), g AS (
  SELECT *, first_value(id) OVER w AS surviving_id, first_value(person_id) OVER w AS surviving_person_id
  FROM p WHERE n IS NOT NULL AND birthday IS NOT NULL WINDOW w AS (PARTITION BY n, birthday ORDER BY id)
)
SELECT id, person_id, surviving_id, surviving_person_id,
       (SELECT count(*) FROM credits c WHERE c.person_id = g.person_id) AS credits,
       (SELECT count(*) FROM nominations c WHERE c.person_id = g.person_id) AS nominations
FROM g WHERE person_id <> surviving_person_id
"""

UNUSED_RECORDS_PURGE = """
SELECT 'persons' AS table_name, id, person_id AS record_key, name_local AS name FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM credits c WHERE c.person_id = p.person_id)
  AND NOT EXISTS (SELECT 1 FROM nominations n WHERE n.person_id = p.person_id)
UNION ALL SELECT 'collections', id, collection_id, name FROM collections p
WHERE NOT EXISTS (SELECT 1 FROM film_collections c WHERE c.collection_id = p.collection_id)
UNION ALL SELECT 'award_categories', id, event_id, event_name FROM award_categories p
WHERE NOT EXISTS (SELECT 1 FROM nominations n WHERE n.award_id = p.event_id)
"""


def _groups(table: str, key: str, texts: list[str], child: str, column: str) -> str:
    white = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    folded = ", ".join(f"lower(trim({text}, {white}))" for text in texts)
    present = " AND ".join(f"{text} IS NOT NULL" for text in texts)
    return f"""
SELECT '{table}' AS table_name, id, CAST({key} AS VARCHAR) AS record_key, CAST(head AS VARCHAR) AS surviving_key,
       (SELECT count(*) FROM {child} c WHERE c.{column} = g.{key}) AS repointed
FROM (
  SELECT *, first_value({key}) OVER (PARTITION BY {folded} ORDER BY id) AS head
  FROM (SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY id) = 1) WHERE {present}
) g WHERE head <> {key}
"""


GROUP_DEDUPE_CASCADE = " UNION ALL ".join([
    _groups("genres", "id", ["name"], "film_genres", "genre_id"),
    _groups("collections", "collection_id", ["name"], "film_collections", "collection_id"),
    _groups("award_categories", "event_id", ["event_name", "event_award_name", "category"], "nominations", "award_id"),
])
