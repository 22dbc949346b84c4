"""SQL fragments shared by the SQL statements that restate the jobs' results."""

# The log's text time: year-month-day with an optional ' hour:minute:second',
# unpadded fields allowed, real dates and clock times only; else NULL.
TEXT_TIME_SQL = """(CASE WHEN regexp_full_match(coalesce({c}, ''),
        '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}( [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})?')
      AND coalesce(TRY_CAST(string_split_regex({c}, '[- :]')[4] AS INTEGER), 0) < 24
      AND coalesce(TRY_CAST(string_split_regex({c}, '[- :]')[5] AS INTEGER), 0) < 60
      AND coalesce(TRY_CAST(string_split_regex({c}, '[- :]')[6] AS INTEGER), 0) < 60
    THEN TRY(make_timestamp(
        CAST(string_split_regex({c}, '[- :]')[1] AS BIGINT),
        CAST(string_split_regex({c}, '[- :]')[2] AS BIGINT),
        CAST(string_split_regex({c}, '[- :]')[3] AS BIGINT),
        coalesce(TRY_CAST(string_split_regex({c}, '[- :]')[4] AS BIGINT), 0),
        coalesce(TRY_CAST(string_split_regex({c}, '[- :]')[5] AS BIGINT), 0),
        coalesce(TRY_CAST(string_split_regex({c}, '[- :]')[6] AS DOUBLE), 0)))
    END)"""

# An order amount is a number: spaces, sign, digits/point, exponent, spaces.
NUMERIC_SQL = r"regexp_full_match({c}, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')"

# The fact table's declared column rules, as (rule, broken) pairs.
FACT_RULES_SQL = [
    ("country", "country IS NULL OR length(country) > 2"),
    ("created_at", "created_at IS NULL"),
    ("device_id", "device_id < 0 OR device_id > 255"),
    ("duration_ms", "duration_ms < 0 OR duration_ms > 4294967295"),
    ("page_id", "page_id IS NULL OR page_id < 0 OR page_id > 4294967295"),
    ("user_id", "user_id < 0 OR user_id > 4294967295"),
]


def text_time(col: str) -> str:
    return TEXT_TIME_SQL.format(c=col)


def numeric(col: str) -> str:
    return NUMERIC_SQL.format(c=col)
