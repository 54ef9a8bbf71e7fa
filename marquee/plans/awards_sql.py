"""Reference SQL (DuckDB dialect) stating what the awards queries return.

The person branch is written literally, as a join of the staged title row to
its film, the film's credits, the credited person and the staged person row,
which checks the credit-expansion plan independently.
"""

from marquee import schemas


def _flag(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) = 'true' THEN true WHEN lower(trim({c})) = 'false' THEN false END"


_BAD = " OR ".join(
    [f"coalesce(lower(trim({f})) NOT IN ('true', 'false', ''), false)" for f in schemas.AWARD_FLAGS]
    + ["coalesce(NOT (year BETWEEN 1901 AND 2155), false)"]
    + [f"coalesce(length({c}) > {n}, false)" for c, n in schemas.STAGING_TEXT_LIMITS.items()])

_TYPED = ", ".join(_flag(c) + f" AS {c}" if c in schemas.AWARD_FLAGS else c
                   for c in [f.name for f in schemas.AWARDS_STAGING.fields])

_COLS = ", ".join(f.name for f in schemas.AWARDS_STAGING.fields)

AWARDS_STAGING_INGEST = f"SELECT {_TYPED} FROM awards_staging WHERE NOT ({_BAD})"

AWARDS_STAGING_CLEAN = f"""
SELECT eventId, eventName,
       CASE WHEN categoryName IS NULL THEN eventName || ' - ' || awardName ELSE awardName END AS awardName,
       year, occurrence, winAnnouncementTime,
       CASE WHEN categoryName IS NULL THEN awardName ELSE categoryName END AS categoryName,
       nomineeNote, name, originalName, songNames, episodeNames, characterNames,
       isWinner, isPrimary, isSecondary, isPerson, isTitle, isCompany, const
FROM ({AWARDS_STAGING_INGEST}) WHERE awardName IS NOT NULL
"""

_NEW_CATEGORIES = f"""
SELECT (SELECT coalesce(max(id), 0) FROM award_categories)
         + row_number() OVER (ORDER BY event_name, event_award_name, category) AS id,
       event_name, event_award_name, category
FROM (
  SELECT lower(eventName) AS k1, lower(awardName) AS k2, lower(categoryName) AS k3,
         min(eventName) AS event_name, min(awardName) AS event_award_name, min(categoryName) AS category
  FROM ({AWARDS_STAGING_CLEAN})
  WHERE eventName IS NOT NULL AND awardName IS NOT NULL AND categoryName IS NOT NULL
  GROUP BY 1, 2, 3
) g
WHERE NOT EXISTS (SELECT 1 FROM award_categories c WHERE lower(c.event_name) = g.k1
                  AND lower(c.event_award_name) = g.k2 AND lower(c.category) = g.k3)
"""

AWARD_CATEGORIES_LOAD = f"""
SELECT id, 'ee' || lpad(CAST(id AS VARCHAR), 8, '0') AS event_id, event_name, event_award_name, category
FROM ({_NEW_CATEGORIES})
"""

_KEYED = f"""
WITH cats AS (
  SELECT event_id, event_name, event_award_name, category FROM award_categories
  UNION ALL SELECT event_id, event_name, event_award_name, category FROM ({AWARD_CATEGORIES_LOAD})
), k AS (
  SELECT lower(event_name) AS k1, lower(event_award_name) AS k2, lower(category) AS k3,
         min(event_id) AS category_key
  FROM cats GROUP BY 1, 2, 3
)
SELECT s.*, k.category_key
FROM ({AWARDS_STAGING_CLEAN}) s
LEFT JOIN k ON lower(s.eventName) = k.k1 AND lower(s.awardName) = k.k2 AND lower(s.categoryName) = k.k3
"""

STAGING_CATEGORY_KEYS = f"""
SELECT coalesce(category_key, eventId) AS eventId, {_COLS.replace("eventId, ", "", 1)} FROM ({_KEYED})
"""

_RESULT = "CASE WHEN {0}.isWinner THEN 'Winner' ELSE 'Nominee' END"

_FILM_CANDIDATES = f"""
SELECT DISTINCT d.film_id, s.year, s.category_key AS award_id, {_RESULT.format("s")} AS award_result,
       CAST(NULL AS VARCHAR) AS person_id
FROM keyed s JOIN details d ON s.const = d.imdb_reference
WHERE s.isPrimary AND s.category_key IS NOT NULL AND s.year IS NOT NULL
"""


def _person_candidates(match_year: bool) -> str:
    year = "AND s.year = t.year" if match_year else ""
    return f"""
SELECT DISTINCT d.film_id, t.year, t.category_key AS award_id, {_RESULT.format("t")} AS award_result,
       p.person_id
FROM keyed t
JOIN details d ON t.const = d.imdb_reference
JOIN credits c ON c.film_id = d.film_id
JOIN persons p ON p.person_id = c.person_id
JOIN keyed s ON s.category_key = t.category_key {year} AND s.const = p.imdb_reference
            AND s.isWinner = t.isWinner
WHERE NOT t.isPrimary AND t.category_key IS NOT NULL AND t.year IS NOT NULL
"""


def _not_stored(cands: str, person: str) -> str:
    return f"""
SELECT * FROM ({cands}) x
WHERE NOT EXISTS (SELECT 1 FROM nominations n WHERE n.film_id = x.film_id AND n.year = x.year
                  AND n.award_id = x.award_id AND (n.award_result = x.award_result OR n.award_result IS NULL)
                  {person})
"""


_FILM_NEW = _not_stored(_FILM_CANDIDATES, "AND n.person_id IS NULL")
_FILM_NEW_COMPAT = _not_stored(_FILM_CANDIDATES, "")
_PERSON_NEW = _not_stored(_person_candidates(True), "AND n.person_id IS NOT DISTINCT FROM x.person_id")
_PERSON_NEW_COMPAT = _not_stored(_person_candidates(False), "")


def _with_keyed(body: str) -> str:
    return f"WITH keyed AS ({_KEYED})\n{body}"


FILM_NOMINATIONS = _with_keyed(_FILM_NEW)
FILM_NOMINATIONS_COMPAT = _with_keyed(_FILM_NEW_COMPAT)
PERSON_NOMINATIONS = _with_keyed(_PERSON_NEW)
PERSON_NOMINATIONS_COMPAT = _with_keyed(_PERSON_NEW_COMPAT)


def _load(film: str, person: str) -> str:
    return _with_keyed(f"""
SELECT id, 'ec' || lpad(CAST(id AS VARCHAR), 8, '0') AS nomination_id,
       film_id, year, award_id, award_result, person_id
FROM (
  SELECT (SELECT coalesce(max(id), 0) FROM nominations)
           + row_number() OVER (ORDER BY film_id, year, award_id, award_result, person_id NULLS FIRST) AS id, *
  FROM (SELECT * FROM ({film}) UNION SELECT * FROM ({person}))
)
""")


AWARDS_LOAD = _load(_FILM_NEW, _PERSON_NEW)
AWARDS_LOAD_COMPAT = _load(_FILM_NEW_COMPAT, _PERSON_NEW_COMPAT)

AWARDS_UNMATCHED_ROWS = _with_keyed("""
, paired AS (
  SELECT DISTINCT t.const, t.year, t.category_key, t.isWinner
  FROM keyed t
  JOIN details d ON t.const = d.imdb_reference
  JOIN credits c ON c.film_id = d.film_id
  JOIN persons p ON p.person_id = c.person_id
  JOIN keyed s ON s.category_key = t.category_key AND s.year = t.year AND s.const = p.imdb_reference
              AND s.isWinner = t.isWinner
  WHERE NOT t.isPrimary AND t.category_key IS NOT NULL AND t.year IS NOT NULL
)
SELECT DISTINCT * FROM (
  SELECT eventName, awardName, categoryName, year, isWinner, isPrimary, const,
    CASE WHEN const NOT IN (SELECT imdb_reference FROM details WHERE imdb_reference IS NOT NULL) THEN 'unknown_title'
         WHEN category_key IS NULL THEN 'no_category'
         WHEN year IS NULL THEN 'no_year'
         WHEN isPrimary IS NULL THEN 'no_flag'
         WHEN NOT isPrimary AND NOT EXISTS (
           SELECT 1 FROM paired p WHERE p.const = k.const AND p.year = k.year
             AND p.category_key = k.category_key AND p.isWinner = k.isWinner) THEN 'no_person'
    END AS reason
  FROM keyed k WHERE const LIKE 'tt%'
) WHERE reason IS NOT NULL
""")

NOMINATION_RESULT_CONFLICTS = """
SELECT film_id, year, award_id, person_id, count(*) AS rows, min(nomination_id) AS first_nomination_id
FROM nominations GROUP BY film_id, year, award_id, person_id
HAVING bool_or(award_result = 'Nominee') AND bool_or(award_result = 'Winner')
"""

PERSON_AWARD_SUMMARY = """
WITH per AS (
  SELECT person_id, film_id, year, award_id, bool_or(award_result = 'Winner') AS won
  FROM nominations WHERE person_id IS NOT NULL GROUP BY person_id, film_id, year, award_id
), names AS (SELECT person_id, min(name_local) AS name_local FROM persons GROUP BY person_id)
SELECT per.person_id, min(names.name_local) AS name_local, count(*) AS nominations,
       count(*) FILTER (WHERE won) AS wins
FROM per LEFT JOIN names ON per.person_id = names.person_id GROUP BY per.person_id
"""

FESTIVAL_YEAR_SUMMARY = """
WITH c AS (
  SELECT event_id, event_name FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY id) AS rn FROM award_categories) WHERE rn = 1
)
SELECT c.event_name, n.year, count(DISTINCT n.award_id) AS categories, count(*) AS nominations,
       count(*) FILTER (WHERE n.award_result = 'Winner') AS winners
FROM nominations n LEFT JOIN c ON n.award_id = c.event_id GROUP BY c.event_name, n.year
"""

AWARD_WINNER_GROSS = """
WITH k AS (
  SELECT film_id, award_result,
         award_id || '|' || CAST(year AS VARCHAR) || '|' || coalesce(person_id, '<none>') AS nom
  FROM nominations
), w AS (
  SELECT film_id, count(DISTINCT nom) FILTER (WHERE award_result = 'Winner') AS wins,
         count(DISTINCT nom) AS nominations
  FROM k GROUP BY film_id
), fg AS (
  SELECT film_id, sum(g) AS film_gross FROM (
    SELECT film_id, country, max(gross_up_to_date) AS g FROM revenue GROUP BY film_id, country
  ) GROUP BY film_id
)
SELECT w.film_id, w.wins, w.nominations, CAST(fg.film_gross AS BIGINT) AS lifetime_gross
FROM w LEFT JOIN fg ON w.film_id = fg.film_id WHERE w.wins > 0
"""
