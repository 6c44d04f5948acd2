"""Configuration variants for building the silver layer."""

from dataclasses import dataclass

from starmart.functions.parsing import ISO_DATE


@dataclass(frozen=True)
class Variant:
    """Options for cleaning matches and building dimensions. Delivery cleaning is the same for all variants."""

    name: str
    date_format: str = ISO_DATE
    # Treat names that differ only in case as one member, as in a database with a case-insensitive collation.
    ignore_case: bool = False
    # Trim leading and trailing spaces from match string columns.
    trim_text: bool = True
    # Derive the season from the year of the match date instead of the start of the season label.
    season_from_date: bool = False
    # Quarantine matches with an unparseable date instead of setting the date to null.
    refuse_bad_dates: bool = False
    # Replace a null margin or target with 0. `NA` always becomes 0.
    null_numbers_are_zero: bool = True
    # Build dimensions from the staged rows, before any repair.
    members_before_repair: bool = False
    # Treat `NA` as a regular team, venue or umpire name.
    missing_is_member: bool = False
    # Resolve `NA` in a fact row to a key if the dimension contains an `NA` member.
    missing_gets_key: bool = False
    # Default a null venue city to `Unknown City`; otherwise its matches get a null venue key.
    default_city: bool = True
    # Sources that seed the player dimension before players from the deliveries are appended.
    curated_players: bool = True
    award_winners: bool = True


STANDARD = Variant("standard")

# Builds dimensions before repair, so fragments of shifted venues become teams and repaired venues get a null key.
MODULAR = Variant(
    "modular", members_before_repair=True, missing_gets_key=True, curated_players=False
)

# Keeps match values as is, validates dates strictly, and resolves award keys for curated players only.
MONOLITHIC = Variant(
    "monolithic",
    trim_text=False,
    season_from_date=True,
    refuse_bad_dates=True,
    null_numbers_are_zero=False,
    missing_is_member=True,
    missing_gets_key=True,
    default_city=False,
    award_winners=False,
)

VARIANTS = {variant.name: variant for variant in (STANDARD, MODULAR, MONOLITHIC)}
