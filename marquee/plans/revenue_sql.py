"""Reference SQL (DuckDB dialect) stating what the revenue queries return.

Each constant reads tables registered as views under their own names. The
tests run these against the same Parquet files and compare with the Spark
plans; they are written independently of the DataFrame code (the literal
report uses a self-join where the plan uses a window).
"""

# Tuesday of the Sunday-first week: first Sunday on or after 1 January, plus 7*(week-1)+2 days.
REPORT_DATE = ("(make_date(year, 1, 1) + CAST((7 - dayofweek(make_date(year, 1, 1))) % 7 AS INTEGER)"
               " + CAST(7 * (week - 1) + 2 AS INTEGER))")

REVENUE_REPORT_DATES = f"""
SELECT id, {REPORT_DATE} AS report_date,
       CAST(year({REPORT_DATE}) AS INTEGER) AS period_year,
       CAST(month({REPORT_DATE}) AS INTEGER) AS period_month
FROM revenue
"""

MONTHLY_GROSS = f"""
WITH r AS (
  SELECT film_id, country, gross_profit, gross_up_to_date, {REPORT_DATE} AS d FROM revenue
), p AS (
  SELECT film_id, country, year(d) AS year, month(d) AS month,
         max(gross_up_to_date) AS cur, sum(gross_profit) AS total
  FROM r GROUP BY film_id, country, year(d), month(d)
), l AS (
  SELECT *, lag(cur) OVER (PARTITION BY film_id, country ORDER BY year, month) AS prev FROM p
)
SELECT film_id, country, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(CASE WHEN prev IS NULL THEN cur WHEN cur > prev THEN cur - prev
                 WHEN cur < prev THEN total ELSE 0 END AS BIGINT) AS monthly_gross
FROM l
"""

MONTHLY_GROSS_COMPAT = f"""
WITH r AS (
  SELECT film_id, country, year, gross_profit, gross_up_to_date,
         CASE WHEN week BETWEEN 1 AND 53 THEN month({REPORT_DATE}) END AS month
  FROM revenue
), g AS (
  SELECT film_id, country, month, min(year) AS year,
         max(gross_up_to_date) AS cur, sum(gross_profit) AS total
  FROM r GROUP BY film_id, country, month
)
SELECT a.film_id, a.country, CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month,
       CAST(CASE WHEN b.cur IS NULL THEN a.cur WHEN a.cur > b.cur THEN a.cur - b.cur
                 WHEN a.cur < b.cur THEN a.total END AS BIGINT) AS monthly_gross
FROM g a LEFT JOIN g b
  ON a.film_id = b.film_id AND a.country = b.country AND a.month = b.month + 1
"""


def _seasonal(monthly_sql: str, null_month_is_winter: bool) -> str:
    winter = "ELSE 'Winter'" if null_month_is_winter else "WHEN month IN (12, 1, 2) THEN 'Winter'"
    cols = ",\n       ".join(
        f"CAST(sum(CASE WHEN year = year(current_date) - {k} THEN monthly_gross END) AS BIGINT) AS {name}"
        for k, name in [(4, "years_ago_4"), (3, "years_ago_3"), (2, "years_ago_2"),
                        (1, "years_ago_1"), (0, "current_year")])
    return f"""
WITH m AS ({monthly_sql}),
s AS (
  SELECT CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer'
              WHEN month IN (9, 10, 11) THEN 'Autumn' {winter} END AS season,
         year, monthly_gross
  FROM m
)
SELECT season,
       {cols}
FROM s WHERE season IS NOT NULL GROUP BY season
"""


SEASONAL_GROSS_5_YEARS = _seasonal(MONTHLY_GROSS, False)
SEASONAL_GROSS_5_YEARS_COMPAT = _seasonal(MONTHLY_GROSS_COMPAT, True)

_SEASON = ("CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer' "
           "WHEN month IN (9, 10, 11) THEN 'Autumn' WHEN month IN (12, 1, 2) THEN 'Winter' END")

COUNTRY_MONTHLY_GROSS = f"""
SELECT country, year, month, CAST(sum(monthly_gross) AS BIGINT) AS gross, count(DISTINCT film_id) AS films
FROM ({MONTHLY_GROSS}) GROUP BY country, year, month
"""

FILM_MONTHLY_GROSS = f"""
SELECT film_id, year, month, CAST(sum(monthly_gross) AS BIGINT) AS gross, count(DISTINCT country) AS countries
FROM ({MONTHLY_GROSS}) GROUP BY film_id, year, month
"""

COUNTRY_SEASONAL_GROSS = f"""
SELECT country, year, {_SEASON} AS season, CAST(sum(monthly_gross) AS BIGINT) AS gross
FROM ({MONTHLY_GROSS}) GROUP BY ALL
"""

FILM_LIFETIME_GROSS = """
SELECT film_id, country, max(gross_up_to_date) AS lifetime_gross, count(*) AS reports,
       min(date) AS first_date, max(date) AS last_date
FROM revenue GROUP BY film_id, country
"""

# Monday-first week: 0 or 53 when the ISO week belongs to another ISO year.
_DATE_WEEK = ("CASE WHEN isoyear(date) < year(date) THEN 0 WHEN isoyear(date) > year(date) THEN 53 "
              "ELSE week(date) END")

REVENUE_CALENDAR_MISMATCH = f"""
SELECT id, year, week, CAST(year(date) AS INTEGER) AS date_year, CAST({_DATE_WEEK} AS INTEGER) AS date_week
FROM revenue
WHERE date IS NOT NULL AND (year <> year(date) OR week <> {_DATE_WEEK})
"""

GROSS_COUNTER_DROPS = """
WITH d AS (
  SELECT film_id, country, date, max(gross_up_to_date) AS day_total
  FROM revenue WHERE date IS NOT NULL GROUP BY film_id, country, date
), p AS (
  SELECT *, max(day_total) OVER (PARTITION BY film_id, country ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM d
)
SELECT film_id, country, date, day_total AS gross_up_to_date, peak AS previous_peak, peak - day_total AS "drop"
FROM p WHERE day_total < peak
"""

REVENUE_DUPLICATE_REPORTS = """
SELECT a.id, min(b.id) AS first_id
FROM revenue a JOIN revenue b
  ON a.film_id IS NOT DISTINCT FROM b.film_id AND a.country IS NOT DISTINCT FROM b.country
 AND a.city IS NOT DISTINCT FROM b.city AND a.year IS NOT DISTINCT FROM b.year
 AND a.week IS NOT DISTINCT FROM b.week AND a.date IS NOT DISTINCT FROM b.date
 AND a.day_of_week IS NOT DISTINCT FROM b.day_of_week AND a.date_comment IS NOT DISTINCT FROM b.date_comment
 AND a.days_in_theaters IS NOT DISTINCT FROM b.days_in_theaters
 AND a.weeks_in_theaters IS NOT DISTINCT FROM b.weeks_in_theaters
 AND a.currency IS NOT DISTINCT FROM b.currency AND a.gross_profit IS NOT DISTINCT FROM b.gross_profit
 AND a.screens IS NOT DISTINCT FROM b.screens AND a.viewers IS NOT DISTINCT FROM b.viewers
 AND a.gross_up_to_date IS NOT DISTINCT FROM b.gross_up_to_date
 AND b.id < a.id
GROUP BY a.id
"""

REVENUE_WEEKDAYS = """
SELECT id, dayname(date) AS day_of_week, day_of_week IS DISTINCT FROM dayname(date) AS changed FROM revenue
"""

COUNTRY_SPELLING_VARIANTS = """
WITH s AS (SELECT country AS spelling, count(*) AS reports FROM revenue GROUP BY country)
SELECT lower(trim(spelling)) AS folded, spelling, reports FROM s
WHERE lower(trim(spelling)) IN (
  SELECT lower(trim(spelling)) FROM s GROUP BY 1 HAVING count(*) > 1)
"""

ASSIGN_REVENUE_IDS = """
SELECT id AS old_id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS id FROM revenue
"""
