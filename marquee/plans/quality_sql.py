"""Reference SQL (DuckDB dialect) for the integrity reports, one SELECT per rule and table.

The SQL names the tables every delivery carries; optional tables
(``schemas.OPTIONAL_TABLES``) are left out, as the jobs read them as empty
when they are absent.
"""

from marquee import schemas
from marquee.plans.quality import CHECKED_TABLES, row_key_column

_OPTIONAL = set(schemas.OPTIONAL_TABLES)
_TABLES = [t for t in CHECKED_TABLES if t not in _OPTIONAL]


def _txt(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _not_null() -> str:
    parts = []
    for t in _TABLES:
        for c in schemas.REQUIRED[t]:
            expr = "coalesce(name, original_name)" if (t, c) == ("films", "name") else c
            parts.append(f"SELECT '{t}' AS table_name, {_txt(row_key_column(t))} AS row_key, "
                         f"'{c}' AS column_name FROM {t} WHERE {expr} IS NULL")
    return "\nUNION ALL ".join(parts)


def _is_text(t: str, c: str) -> bool:
    return schemas.TABLES[t][c].dataType.typeName() == "string"


def _dups(t: str, cols: list[str], fold: bool) -> str:
    parts = [f"lower({c})" if fold and _is_text(t, c) else c for c in cols]
    keyv = " || '|' || ".join(_txt(p) for p in parts)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT {keyv} AS key_value, count(*) AS rows FROM {t} WHERE {nn} "
            f"GROUP BY {', '.join(parts)} HAVING count(*) > 1")


NOT_NULL_VIOLATIONS = _not_null()

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, key_value, rows FROM ({_dups(t, cols, False)})"
    for t, cols in schemas.PRIMARY_KEYS.items() if t not in _OPTIONAL)

UNIQUE_KEY_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, key_value, rows FROM ({_dups(t, cols, True)})"
    for t, cols in schemas.UNIQUE_KEYS if t not in _OPTIONAL)

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{ccol}' AS child_column, {_txt(ccol)} AS value, count(*) AS rows "
    f"FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {ccol}"
    for child, ccol, parent, pcol in schemas.FOREIGN_KEYS if child not in _OPTIONAL and parent not in _OPTIONAL)


def _enum() -> str:
    parts = []
    for t, c, values in schemas.ENUMS:
        inlist = ", ".join(f"'{v}'" for v in values)
        case = " ".join(f"WHEN lower({c}) = '{v.lower()}' THEN '{v}'" for v in values)
        parts.append(f"SELECT '{t}' AS table_name, {_txt(row_key_column(t))} AS row_key, '{c}' AS column_name, "
                     f"{c} AS value, CASE {case} END AS conformed FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({inlist})")
    return "\nUNION ALL ".join(parts)


ENUM_CONFORMANCE = _enum()


def _ranges() -> str:
    parts = []
    for t in _TABLES:
        key = _txt(row_key_column(t))
        for c, n in schemas.TEXT_LIMITS.get(t, {}).items():
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, {_txt(c)} AS value "
                         f"FROM {t} WHERE length({c}) > {n}")
        for c, (lo, hi) in schemas.NUMERIC_RANGES.get(t, {}).items():
            conds = ([f"{c} < {lo}"] if lo is not None else []) + ([f"{c} > {hi}"] if hi is not None else [])
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, {_txt(c)} AS value "
                         f"FROM {t} WHERE {' OR '.join(conds)}")
    return "\nUNION ALL ".join(parts)


TYPE_RANGE_VIOLATIONS = _ranges()

INTEGRITY_REPORT = f"""
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT table_name, 'not_null' AS rule, count(*) AS violations FROM ({NOT_NULL_VIOLATIONS}) GROUP BY table_name
  UNION ALL SELECT table_name, 'primary_key', sum(rows) FROM ({PRIMARY_KEY_VIOLATIONS}) GROUP BY table_name
  UNION ALL SELECT table_name, 'unique', sum(rows) FROM ({UNIQUE_KEY_VIOLATIONS}) GROUP BY table_name
  UNION ALL SELECT child_table, 'foreign_key', sum(rows) FROM ({FOREIGN_KEY_VIOLATIONS}) GROUP BY child_table
  UNION ALL SELECT table_name, 'enum', count(*) FROM ({ENUM_CONFORMANCE}) WHERE conformed IS NULL GROUP BY table_name
  UNION ALL SELECT table_name, 'range', count(*) FROM ({TYPE_RANGE_VIOLATIONS}) GROUP BY table_name
) WHERE violations > 0
"""
