"""Declared schemas of every stored table, and the rules that go with them.

Parquet does not enforce keys, NOT NULL or value domains, so the limits below
are data: the ingest jobs and the integrity checks read them instead of
repeating literals.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILMS = _schema(
    ("id", _L), ("film_id", _S), ("name", _S), ("original_name", _S),
    ("year", _I), ("country", _S), ("runtime_min", _I),
)
DETAILS = _schema(
    ("film_id", _S), ("age_rating", _S), ("mpaa_rating", _S), ("description", _S),
    ("logline", _S), ("studio", _S), ("budget", _L), ("budget_currency", _S),
    ("premiere_date", T.DateType()), ("digital_release_date", T.DateType()),
    ("imdb_reference", _S),
)
GENRES = _schema(("id", _L), ("name", _S))
FILM_GENRES = _schema(("film_id", _S), ("genre_id", _L))
PERSONS = _schema(
    ("id", _L), ("person_id", _S), ("name_local", _S), ("name_eng", _S),
    ("birthday", T.DateType()), ("birth_place", _S), ("imdb_reference", _S),
)
CREDITS = _schema(
    ("id", _L), ("film_id", _S), ("person_id", _S), ("role_in_team", _S), ("role_in_film", _S),
)
COLLECTIONS = _schema(("id", _L), ("collection_id", _S), ("name", _S))
# Critics' scores per film: IMDb out of 10 with one decimal, the other two in percent.
RATINGS = _schema(("film_id", _S), ("imdb", T.DecimalType(3, 1)), ("rottentomatos", _I), ("metacritics", _I))
FILM_COLLECTIONS = _schema(("film_id", _S), ("collection_id", _S))
AWARD_CATEGORIES = _schema(
    ("id", _L), ("event_id", _S), ("event_name", _S), ("event_award_name", _S), ("category", _S),
)
NOMINATIONS = _schema(
    ("id", _L), ("nomination_id", _S), ("film_id", _S), ("year", _I), ("award_id", _S),
    ("award_result", _S), ("person_id", _S),
)
REVENUE = _schema(
    ("id", _L), ("film_id", _S), ("country", _S), ("city", _S), ("year", _I), ("week", _I),
    ("date", T.DateType()), ("day_of_week", _S), ("date_comment", _S),
    ("days_in_theaters", _I), ("weeks_in_theaters", _I), ("currency", _S),
    ("gross_profit", _L), ("screens", _L), ("viewers", _L), ("gross_up_to_date", _L),
    ("created_at", T.TimestampNTZType()), ("updated_at", T.TimestampNTZType()),
)

# The six yes/no columns of an awards export.
AWARD_FLAGS = ["isWinner", "isPrimary", "isSecondary", "isPerson", "isTitle", "isCompany"]

_STAGING_HEAD = [
    ("eventId", _S), ("eventName", _S), ("awardName", _S), ("year", _I), ("occurrence", _I),
    ("winAnnouncementTime", T.DecimalType(10, 0)), ("categoryName", _S), ("nomineeNote", _S),
    ("name", _S), ("originalName", _S), ("songNames", _S), ("episodeNames", _S),
    ("characterNames", _S),
]
# An awards export as delivered: flags are text and a free-text notes column trails.
AWARDS_EXPORT = _schema(*_STAGING_HEAD, *[(f, _S) for f in AWARD_FLAGS], ("const", _S), ("notes", _S))
# The typed staging table the awards load works on (20 columns, no notes).
AWARDS_STAGING = _schema(*_STAGING_HEAD, *[(f, T.BooleanType()) for f in AWARD_FLAGS], ("const", _S))

TABLES: dict[str, T.StructType] = {
    "films": FILMS,
    "details": DETAILS,
    "genres": GENRES,
    "film_genres": FILM_GENRES,
    "persons": PERSONS,
    "credits": CREDITS,
    "collections": COLLECTIONS,
    "film_collections": FILM_COLLECTIONS,
    "ratings": RATINGS,
    "award_categories": AWARD_CATEGORIES,
    "nominations": NOMINATIONS,
    "revenue": REVENUE,
    "awards_staging": AWARDS_EXPORT,
    "awards_staging_typed": AWARDS_STAGING,
}

# Declared tables that a delivered folder may lack; jobs read them as empty when absent.
OPTIONAL_TABLES = ["ratings"]

# Tables physically partitioned on write, so that scans can prune partitions.
PARTITION_COLUMNS: dict[str, list[str]] = {"revenue": ["year"]}

# Largest key number that fits the 8-digit string keys (prefix + 8 digits).
MAX_KEY_NUMBER = 99_999_999

# String-key prefixes of the generated catalogue keys.
KEY_PREFIX = {
    "films": "ff",
    "persons": "pp",
    "collections": "cc",
    "award_categories": "ee",
    "nominations": "ec",
}

# Role of a director in credits.role_in_team (compared trimmed, ignoring case).
DIRECTOR_ROLE = "режиссер"
# Suffix of the runtime label on a catalogue card ("95 мин").
RUNTIME_SUFFIX = " мин"

# Columns that must not be NULL, per table (after the title fallback on films).
REQUIRED: dict[str, list[str]] = {
    "films": ["id", "film_id", "name", "original_name", "year", "country", "runtime_min"],
    "details": ["film_id"],
    "genres": ["id"],
    "film_genres": ["film_id", "genre_id"],
    "persons": ["id", "person_id", "name_local", "name_eng"],
    "credits": ["id", "film_id", "person_id"],
    "collections": ["id", "collection_id", "name"],
    "film_collections": ["film_id", "collection_id"],
    "ratings": ["film_id"],
    "award_categories": ["id", "event_id", "event_name", "category"],
    "nominations": ["id", "nomination_id", "film_id", "year", "award_id"],
    "revenue": ["id", "film_id", "country", "year", "week", "gross_profit", "gross_up_to_date"],
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "films": ["film_id"],
    "details": ["film_id"],
    "genres": ["id"],
    "persons": ["person_id"],
    "credits": ["id"],
    "collections": ["collection_id"],
    "ratings": ["film_id"],
    "award_categories": ["event_id"],
    "nominations": ["nomination_id"],
    "revenue": ["id"],
}

# Declared unique keys, natural keys included; text parts compare ignoring case.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("films", ["id"]),
    ("films", ["original_name", "year", "runtime_min"]),
    ("details", ["imdb_reference"]),
    ("persons", ["id"]),
    ("persons", ["name_local", "birthday"]),
    ("collections", ["id"]),
    ("award_categories", ["id"]),
    ("award_categories", ["event_name", "event_award_name", "category"]),
    ("nominations", ["film_id", "year", "award_id", "person_id"]),
]

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("details", "film_id", "films", "film_id"),
    ("film_genres", "film_id", "films", "film_id"),
    ("credits", "film_id", "films", "film_id"),
    ("film_collections", "film_id", "films", "film_id"),
    ("ratings", "film_id", "films", "film_id"),
    ("nominations", "film_id", "films", "film_id"),
    ("revenue", "film_id", "films", "film_id"),
    ("film_genres", "genre_id", "genres", "id"),
    ("credits", "person_id", "persons", "person_id"),
    ("nominations", "person_id", "persons", "person_id"),
    ("film_collections", "collection_id", "collections", "collection_id"),
    ("nominations", "award_id", "award_categories", "event_id"),
]

# Tables that refer to films.film_id, in the order reports list them.
FILM_CHILDREN = ["details", "film_genres", "credits", "film_collections", "ratings", "nominations", "revenue"]

# Closed value domains, in their declared spelling.
AGE_RATINGS = ["0+", "6+", "12+", "16+", "18+"]
MPAA_RATINGS = ["G", "PG", "PG-13", "R", "NC-17", "NR"]
AWARD_RESULTS = ["Nominee", "Winner"]
ENUMS: list[tuple[str, str, list[str]]] = [
    ("details", "age_rating", AGE_RATINGS),
    ("details", "mpaa_rating", MPAA_RATINGS),
    ("nominations", "award_result", AWARD_RESULTS),
]

# Maximum text lengths in characters.
_KEY_COLUMNS = ["film_id", "person_id", "collection_id", "event_id", "nomination_id", "award_id"]
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "films": {"name": 120, "original_name": 120, "country": 100},
    "details": {"studio": 150, "budget_currency": 3, "imdb_reference": 10},
    "persons": {"name_local": 120, "name_eng": 120, "birth_place": 160, "imdb_reference": 10},
    "credits": {"role_in_team": 120, "role_in_film": 150},
    "collections": {"name": 255},
    "award_categories": {"event_name": 255, "event_award_name": 255, "category": 255},
    "revenue": {"country": 100, "city": 100, "day_of_week": 10, "date_comment": 255, "currency": 3},
}
for _table, _schema_ in TABLES.items():
    if _table in ("awards_staging", "awards_staging_typed"):
        continue
    for _f in _schema_.fields:
        if _f.name in _KEY_COLUMNS:
            TEXT_LIMITS.setdefault(_table, {})[_f.name] = 10

# Numeric ranges (inclusive); None means unbounded.
YEAR_RANGE = (1901, 2155)
NUMERIC_RANGES: dict[str, dict[str, tuple[int | None, int | None]]] = {
    "films": {"year": YEAR_RANGE},
    "nominations": {"year": YEAR_RANGE},
    "details": {"budget": (0, None)},
    "ratings": {"imdb": (0, 10), "rottentomatos": (0, 100), "metacritics": (0, 100)},
    "revenue": {
        "year": YEAR_RANGE,
        "gross_profit": (0, None), "gross_up_to_date": (0, None),
        "screens": (0, None), "viewers": (0, None),
        "week": (0, 65535), "days_in_theaters": (0, 65535), "weeks_in_theaters": (0, 65535),
    },
}

# Text limits of the awards export (notes is free text and not checked).
STAGING_TEXT_LIMITS: dict[str, int] = {
    "eventId": 60, "const": 60,
    **{c: 255 for c in ["eventName", "awardName", "categoryName", "nomineeNote", "name",
                        "originalName", "songNames", "episodeNames", "characterNames"]},
}

DEFAULT_CURRENCY = "USD"
