"""DuckDB expressions shared by the reference SQL of the jobs.

The reference SQL states what a job returns, independently of Spark, so tests can compare the two.
"""


def java_split(text: str) -> str:
    """DuckDB list of the tokens of ``text`` split at single spaces, trailing empties dropped."""
    return (f"(CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({text}, ' '), ' ') END)")


def java_field(text: str, index: int) -> str:
    """Zero-based token ``index`` of ``text``, or NULL."""
    return f"{java_split(text)}[{index + 1}]"


def strict_int(text: str) -> str:
    """A 32-bit integer from optionally signed decimal digits, else NULL."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def json_string(doc: str, field: str) -> str:
    return (f"(CASE WHEN json_valid({doc}) AND json_type({doc}) = 'OBJECT' "
            f"AND json_type({doc}, '$.{field}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{field}') END)")


def json_integer(doc: str, field: str, sql_type: str) -> str:
    return (f"(CASE WHEN json_valid({doc}) AND json_type({doc}) = 'OBJECT' "
            f"AND json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '$.{field}') AS {sql_type}) END)")


def json_object(doc: str) -> str:
    return f"(json_valid({doc}) AND json_type({doc}) = 'OBJECT')"


def sliding_window_sql(rows: str, keys: str, measure: str) -> str:
    """DuckDB counts per 60 s window sliding by 10 s: each row joins its 6 windows."""
    return f"""
SELECT make_timestamp((epoch_us(received_at) // 10000000 - i) * 10000000) AS window_start,
       make_timestamp((epoch_us(received_at) // 10000000 - i) * 10000000 + 60000000) AS window_end,
       {keys}, count(*)::BIGINT AS {measure}
FROM ({rows}), range(6) r(i)
GROUP BY ALL
"""
