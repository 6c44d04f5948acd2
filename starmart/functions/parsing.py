"""Safe casts for staged strings: invalid values become null instead of failing the load.

Spark's casts accept more than the feeds allow (tab padding, `NaN`, `2020` as a date) and
reject invalid input by throwing internally, which is slow. Each cast is therefore guarded by a regex.
"""

from starmart.functions.text import MISSING

ISO_DATE = "yyyy-MM-dd"

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = f"{_DECIMAL}(?:[eE]{_INTEGER})?"
_SMALL_INT_LITERALS = ", ".join(f"'{value}'" for value in range(20))
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _full_match(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *+{pattern} *+\z'"


def prevent_pushdown(expr: str) -> str:
    """Wrap an expression to block predicate pushdown without changing its value.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so a cast
    column would be re-parsed for every predicate and join on it, even though such a filter can never
    reach the scan. Referencing the nondeterministic `spark_partition_id()` prevents this.
    """
    return f"if(spark_partition_id() >= 0, {expr}, NULL)"


def is_number(column: str) -> str:
    """Check for a decimal with an optional sign and exponent, allowing surrounding spaces."""
    return _full_match(column, _NUMBER)


def integer_or_null(column: str) -> str:
    """Parse an optional sign and ASCII digits as a 32-bit int. Small values, common in deliveries, skip the regex."""
    return f"if({column} IN ({_SMALL_INT_LITERALS}) OR {_full_match(column, _INTEGER)}, try_cast({column} AS int), NULL)"


def id_or_null(column: str) -> str:
    """Parse a 64-bit id using the `integer_or_null` format. Positive ids in canonical form skip the regex."""
    cast_expr = f"try_cast({column} AS bigint)"
    is_canonical = (
        f"{column} >= '1' AND {column} < ':' AND string({cast_expr}) = {column}"
    )
    return f"if({is_canonical} OR {_full_match(column, _INTEGER)}, {cast_expr}, NULL)"


def decimal_or_null(column: str, sql_type: str) -> str:
    """Parse a decimal with no exponent, rounding half away from zero to the scale of `sql_type`."""
    return f"CASE WHEN {_full_match(column, _DECIMAL)} THEN try_cast({column} AS {sql_type}) END"


def date_or_null(column: str, date_format: str = ISO_DATE) -> str:
    """Parse a valid calendar date in `date_format`, allowing surrounding spaces."""
    if date_format == ISO_DATE:
        return f"CASE WHEN {_full_match(column, _ISO_DATE_PATTERN)} THEN try_cast({column} AS date) END"
    return f"try_to_date(trim({column}), '{date_format}')"


def missing_to_zero(column: str, parsed_expr: str, include_nulls: bool) -> str:
    """Return 0 if the column is `NA` (or null, when `include_nulls` is set), otherwise `parsed_expr`."""
    is_missing = f"{column} = '{MISSING}'" + (
        f" OR {column} IS NULL" if include_nulls else ""
    )
    return f"if({is_missing}, 0Y, {parsed_expr})"


def normalize_flag(column: str) -> str:
    """Map `1`, `true` and `yes` (case-insensitive) to 1, and everything else, including null, to 0."""
    return f"if(lower(trim({column})) IN ('1', 'true', 'yes'), 1, 0)"


def season_from_label(column: str) -> str:
    """Extract the start year from a season label: both `2019` and `2019/20` give 2019."""
    return integer_or_null(f"if(contains({column}, '/'), left({column}, 4), {column})")
