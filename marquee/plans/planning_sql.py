"""Reference SQL (DuckDB dialect) for the planning figures."""

from marquee.plans.revenue_sql import REPORT_DATE

_TRIMMED = r"trim(country, E' \t\n\x0b\x0c\r')"
_WORLDWIDE = f"""(SELECT film_id, sum(g) AS gross FROM (
  SELECT film_id, lower({_TRIMMED}) AS c, max(gross_up_to_date) AS g FROM revenue GROUP BY ALL) GROUP BY film_id)"""

FESTIVAL_WINNER_GROSS = f"""
WITH n AS (
  SELECT (SELECT arg_min_null(event_name, id) FROM award_categories c WHERE c.event_id = n.award_id) AS event_name,
         year, film_id, award_result FROM nominations n
), f AS (
  SELECT event_name, year, film_id, coalesce(bool_or(award_result = 'Winner'), false) AS won FROM n GROUP BY ALL
)
SELECT event_name, year,
       count(f.film_id) FILTER (won) AS winner_films, CAST(sum(gross) FILTER (won) AS BIGINT) AS winner_gross,
       count(f.film_id) FILTER (NOT won) AS nominee_films, CAST(sum(gross) FILTER (NOT won) AS BIGINT) AS nominee_gross
FROM f LEFT JOIN {_WORLDWIDE} w ON f.film_id = w.film_id
GROUP BY event_name, year
"""

# Looks up every country's highest counter for every date instead of summing rises.
BUDGET_PAYBACK = f"""
WITH b AS (
  SELECT film_id, max(budget) AS budget FROM details WHERE budget > 0 AND upper(budget_currency) = 'USD' GROUP BY film_id
), r AS (
  SELECT film_id, lower({_TRIMMED}) AS c, {REPORT_DATE} AS d, max(gross_up_to_date) AS g
  FROM revenue SEMI JOIN b USING (film_id) GROUP BY ALL
), a AS (
  SELECT t.film_id, t.d, r.c, max(r.g) AS g
  FROM (SELECT DISTINCT film_id, d FROM r WHERE d IS NOT NULL) t JOIN r ON t.film_id = r.film_id AND r.d <= t.d
  GROUP BY ALL
), w AS (
  SELECT film_id, d, coalesce(sum(g), 0) AS gross FROM a GROUP BY film_id, d
), p AS (
  SELECT film_id, budget, max(gross) AS life, min(d) AS first, min(d) FILTER (gross >= budget) AS paid
  FROM w JOIN b USING (film_id) GROUP BY film_id, budget
)
SELECT film_id, budget, CAST(life AS BIGINT) AS lifetime_gross, life / budget AS return_ratio, paid AS payback_date,
       CAST((paid - first) // 7 AS INTEGER) AS payback_weeks
FROM p
"""

WEEKLY_GROSS_CHART = f"""
WITH w AS (
  SELECT film_id, upper({_TRIMMED}) AS country, {REPORT_DATE} AS week_date,
         max(gross_up_to_date) AS cur, sum(gross_profit) AS total
  FROM revenue GROUP BY ALL
), l AS (
  SELECT *, lag(cur) OVER (PARTITION BY film_id, country ORDER BY week_date) AS prev FROM w WHERE week_date IS NOT NULL
), g AS (
  SELECT film_id, country, week_date,
         CAST(CASE WHEN prev IS NULL THEN cur WHEN cur > prev THEN cur - prev WHEN cur < prev THEN total ELSE 0 END AS BIGINT)
           AS weekly_gross
  FROM l
), c AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country, week_date ORDER BY weekly_gross DESC, film_id) AS INTEGER) AS rank
  FROM g WHERE weekly_gross > 0 QUALIFY rank <= 10
), t AS (
  SELECT film_id, coalesce(name, original_name) AS title FROM films
  QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY id) = 1
)
SELECT c.country, c.week_date, c.rank, c.film_id, title, c.weekly_gross, p.rank AS previous_rank,
       (SELECT count(*) FROM c e WHERE e.film_id = c.film_id AND e.country = c.country AND e.week_date <= c.week_date)
         AS weeks_on_chart
FROM c LEFT JOIN c p ON p.film_id = c.film_id AND p.country = c.country AND p.week_date = c.week_date - 7
LEFT JOIN t ON t.film_id = c.film_id
"""
