"""SQL expression builders for string columns where a missing value is null or the sentinel `NA`."""

MISSING = "NA"
UNKNOWN_CITY = "Unknown City"


def known(*columns: str) -> str:
    """Check that no column is null or `NA`. Never evaluates to null; empty strings count as present."""
    return (
        "("
        + " AND ".join(
            f"{column} IS NOT NULL AND {column} <> '{MISSING}'" for column in columns
        )
        + ")"
    )


def missing_to_null(column: str) -> str:
    """Replace `NA` with null."""
    return f"nullif({column}, '{MISSING}')"


def trim_or_default(column: str, default: str) -> str:
    """Trim the column, replacing null with `default`."""
    return f"coalesce(trim({column}), '{default}')"


def fold_case(column: str) -> str:
    """Lowercase the column using the Unicode root locale, regardless of the executor locale."""
    return f"collate(lower(collate({column}, 'UNICODE')), 'UTF8_BINARY')"


def normalize_alphanumeric(column: str) -> str:
    """Lowercase the column and strip everything except letters and decimal digits."""
    return rf"regexp_replace({fold_case(column)}, r'[^\p{{L}}\p{{Nd}}]+', '')"
