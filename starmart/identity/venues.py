"""Resolve venue dimension members that refer to the same ground.

A ground is identified by the leading name in the venue string plus its city. Quotes, quoted nicknames,
bracketed text and the address after the first comma are ignored. The city is part of the key because
grounds in different cities often share a name.
"""

from pyspark.sql import DataFrame

from starmart.functions.text import MISSING, UNKNOWN_CITY, known, normalize_alphanumeric
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    mode_expr,
)
from starmart.silver.dimensions import venue_city
from starmart.storage.scratch import stage

_VENUE_KEY = ("venue_name", "city")

_NAME_WITHOUT_BRACKETS = r"regexp_replace(venue_name, r'\([^)]*+\)?|\[[^\]]*+\]?', '')"
_GROUND_NAME = (
    rf"""trim(regexp_extract({_NAME_WITHOUT_BRACKETS}, r'\A[\s"]*+([^,"]*+)'))"""
)
_ADDRESS_PARTS = (
    f"filter(split({_NAME_WITHOUT_BRACKETS}, ','), (part, place) -> place > 0)"
)
_ADDRESS = f"transform({_ADDRESS_PARTS}, part -> {normalize_alphanumeric('part')})"
_STATED_CITY = f"if(city IN ('{MISSING}', '{UNKNOWN_CITY}'), NULL, nullif({normalize_alphanumeric('city')}, ''))"


def resolve_venue_aliases(matches: DataFrame) -> DataFrame:
    """Map each venue member to its canonical ground and record how the city was determined.

    `city_source` is `stated` if the member has a city, `address` if part of its address maps to exactly
    one city, or `ground_name` if its name does. Members with several candidate cities, or none, are
    marked `unresolved` and assigned to `Unknown City` rather than guessed.
    """
    venue_counts = aggregate_by(
        matches.filter(known("venue")),
        ["venue AS venue_name", f"{venue_city()} AS city"],
        matches="count(*)",
    )
    parsed = with_columns(
        venue_counts, ground_name=f"coalesce(nullif({_GROUND_NAME}, ''), venue_name)"
    )
    ground_key_expr = (
        f"coalesce(nullif({normalize_alphanumeric('ground_name')}, ''), ground_name)"
    )
    members = stage(
        with_columns(
            parsed, ground=ground_key_expr, address=_ADDRESS, stated_city=_STATED_CITY
        )
    )

    city_source_expr = "CASE WHEN stated_city IS NOT NULL THEN 'stated' ELSE coalesce(inferred_from, 'unresolved') END"
    inferred = members.join(_infer_cities(members), list(_VENUE_KEY), "left")
    resolved = stage(
        with_columns(
            inferred,
            town="coalesce(stated_city, inferred_city, '')",
            city_source=city_source_expr,
        )
    )
    grounds = aggregate_by(
        resolved,
        ["ground", "town"],
        canonical_venue=_most_common_spelling("ground_name"),
        canonical_city=f"coalesce({_most_common_spelling('city', 'stated_city IS NOT NULL')}, '{UNKNOWN_CITY}')",
        aliases="count(*)",
        ground_matches="sum(matches)",
    )
    return skew_join(resolved, grounds, ["ground", "town"]).select(
        *_VENUE_KEY,
        "canonical_venue",
        "canonical_city",
        "city_source",
        "matches",
        "aliases",
        "ground_matches",
    )


def _infer_cities(members: DataFrame) -> DataFrame:
    """Infer missing cities from lookup keys that map to exactly one city for the same ground name.

    Members with a city provide three keys: the district, the city and an empty string for name-only matching.
    Later address parts, such as a gate, are excluded because they are not specific to a city.
    """
    members_with_city = members.filter("stated_city IS NOT NULL")
    candidates = with_columns(
        members_with_city, clue="explode(array(get(address, 0), stated_city, ''))"
    )
    city_lookup = aggregate_by(
        candidates, ["ground", "clue"], points_to=_unique_value_or_null("stated_city")
    )
    unresolved = with_columns(
        members.filter("stated_city IS NULL"), clue="explode(array_append(address, ''))"
    )
    return aggregate_by(
        skew_join(
            unresolved, city_lookup.filter("points_to IS NOT NULL"), ["ground", "clue"]
        ),
        _VENUE_KEY,
        inferred_city=_unique_value_or_null("points_to"),
        inferred_from="if(max(clue) = '', 'ground_name', 'address')",
    ).filter("inferred_city IS NOT NULL")


def _most_common_spelling(column: str, condition: str = "true") -> str:
    """Select the spelling of the member with the most matches, ranking all-uppercase spellings last."""
    return mode_expr(column, f"if({column} = upper({column}), 0, matches)", condition)


def _unique_value_or_null(column: str) -> str:
    return f"if(min({column}) = max({column}), min({column}), NULL)"
