"""Reference SQL (DuckDB dialect) for the market views."""

from marquee.plans.revenue_sql import MONTHLY_GROSS

FILM_TOP_MARKETS = """
SELECT film_id, CAST(rank AS INTEGER) AS rank, country, lifetime_gross FROM (
  SELECT film_id, country, lifetime_gross,
         row_number() OVER (PARTITION BY film_id ORDER BY lifetime_gross DESC, country ASC NULLS LAST) AS rank
  FROM (SELECT film_id, country, max(gross_up_to_date) AS lifetime_gross FROM revenue GROUP BY film_id, country)
) WHERE rank <= 3
"""

COUNTRY_MARKET_SHARE = f"""
WITH g AS (SELECT year, country, CAST(sum(monthly_gross) AS BIGINT) AS gross FROM ({MONTHLY_GROSS})
           GROUP BY year, country)
SELECT year, country, gross,
       CASE WHEN sum(gross) OVER (PARTITION BY year) <> 0
            THEN gross / sum(gross) OVER (PARTITION BY year) END AS share
FROM g
"""

WEEKEND_REPORT_SHARE = """
SELECT film_id, country, count(*) AS reports,
       count(*) FILTER (WHERE date_comment = 'WEEKEND DATA') AS weekend_reports,
       count(*) FILTER (WHERE date_comment = 'WEEKEND DATA') / count(*) AS weekend_share
FROM revenue GROUP BY film_id, country
"""

AWARD_GROSS_LIFT = """
WITH wins AS (
  SELECT film_id, min(year) AS first_win_year,
         count(DISTINCT award_id || '|' || CAST(year AS VARCHAR) || '|' || coalesce(person_id, '<none>')) AS wins
  FROM nominations WHERE award_result = 'Winner' GROUP BY film_id),
per_country AS (
  SELECT r.film_id, r.country, w.first_win_year, w.wins,
         coalesce(max(r.gross_up_to_date) FILTER (WHERE year(r.date) < w.first_win_year), 0) AS before_win,
         max(r.gross_up_to_date) AS life,
         count(*) FILTER (WHERE year(r.date) < w.first_win_year) AS n_before,
         count(*) AS n_all
  FROM revenue r JOIN wins w ON r.film_id = w.film_id
  WHERE r.date IS NOT NULL
  GROUP BY r.film_id, r.country, w.first_win_year, w.wins)
SELECT film_id, first_win_year, wins,
       CAST(sum(before_win) AS BIGINT) AS gross_before_win,
       CAST(sum(life) - sum(before_win) AS BIGINT) AS gross_from_win,
       CAST(sum(life) AS BIGINT) AS lifetime_gross,
       CAST(sum(n_before) AS BIGINT) AS reports_before_win,
       CAST(sum(n_all) - sum(n_before) AS BIGINT) AS reports_from_win
FROM per_country GROUP BY film_id, first_win_year, wins
"""

OPENING_WEEK_GROSS = """
WITH d AS (
  SELECT film_id, country, date, max(gross_up_to_date) AS g
  FROM revenue WHERE date IS NOT NULL GROUP BY film_id, country, date),
f AS (SELECT film_id, country, min(date) AS first_date FROM d GROUP BY film_id, country),
o AS (
  SELECT d.film_id, d.country, f.first_date,
         max(g) FILTER (WHERE d.date < f.first_date + INTERVAL 7 DAY) AS opening_gross,
         max(g) AS lifetime_gross
  FROM d JOIN f ON d.film_id = f.film_id AND d.country = f.country
  GROUP BY d.film_id, d.country, f.first_date)
SELECT film_id, country, first_date, opening_gross, lifetime_gross,
       CASE WHEN lifetime_gross <> 0 THEN opening_gross / lifetime_gross END AS opening_share
FROM o
"""

MARKET_SIMILARITY = r"""
WITH g AS (
  SELECT film_id, upper(trim(country, E' \t\n\x0b\x0c\r')) AS country, max(gross_up_to_date) AS gross FROM revenue GROUP BY 1, 2 HAVING max(gross_up_to_date) > 0
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS films, CAST(sum(a.gross) AS BIGINT) AS gross_a, CAST(sum(b.gross) AS BIGINT) AS gross_b,
       CASE WHEN count(*) >= 3 AND min(a.gross) < max(a.gross) AND min(b.gross) < max(b.gross) THEN corr(ln(a.gross), ln(b.gross)) END AS correlation
FROM g a JOIN g b ON a.film_id = b.film_id AND a.country < b.country GROUP BY 1, 2
"""
