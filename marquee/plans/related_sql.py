"""Reference SQL (DuckDB dialect) for comparable titles."""

RELATED_FILMS = """
WITH c AS (
  SELECT DISTINCT film_id, person_id FROM credits
  WHERE person_id IS NOT NULL AND film_id IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
), g AS (SELECT DISTINCT film_id, genre_id FROM film_genres WHERE genre_id IS NOT NULL
), p AS (SELECT a.film_id, b.film_id AS other, count(*) AS people FROM c a JOIN c b ON a.person_id = b.person_id AND a.film_id <> b.film_id GROUP BY ALL
), s AS (SELECT a.film_id, b.film_id AS other, count(*) AS genres FROM g a JOIN g b ON a.genre_id = b.genre_id AND a.film_id <> b.film_id GROUP BY ALL)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY people DESC, coalesce(genres, 0) DESC, other) AS rank,
       other AS related_film_id, people AS shared_people, coalesce(genres, 0) AS shared_genres
FROM p LEFT JOIN s USING (film_id, other) QUALIFY rank <= 5
"""
