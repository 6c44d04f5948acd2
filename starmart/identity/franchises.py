"""Resolve team names to franchises across renames and mergers."""

from pyspark.sql import DataFrame

from starmart.functions.text import known, missing_to_null
from starmart.operators.components import connected_components
from starmart.operators.lookups import Lookup, fits_broadcast, lookup_roles
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    top_n_per_group,
)
from starmart.storage.scratch import stage

_TEAM_COLUMNS = ("team1", "team2", "winner", "toss_winner")


def resolve_franchise_names(team_renames: DataFrame) -> DataFrame:
    """Map each `team_name` in the rename history to its `franchise`, the latest name in its connected component."""
    edges = team_renames.selectExpr(
        "trim(old_name) AS old_name", "trim(new_name) AS new_name", "renamed_on"
    )
    edges = edges.filter(known("old_name", "new_name"))
    components = connected_components(edges, "old_name", "new_name").withColumnRenamed(
        "node", "new_name"
    )
    component_edges = stage(
        with_columns(
            edges.join(components, "new_name", "left"),
            component="coalesce(component, new_name)",
        )
    )
    latest_renames = top_n_per_group(
        component_edges, ["component"], ["renamed_on DESC", "new_name"], 1
    )
    resolved = skew_join(
        component_edges,
        latest_renames.selectExpr("component", "new_name AS franchise"),
        ["component"],
    )
    return resolved.selectExpr(
        "explode(array(old_name, new_name)) AS team_name", "franchise"
    ).distinct()


def franchise_standings(matches: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Count all-time matches, wins and toss wins per franchise. A team that was never renamed is its own franchise."""
    name_mapping = stage(resolve_franchise_names(team_renames))
    teams = matches.selectExpr(
        "id", *(f"{missing_to_null(column)} AS {column}" for column in _TEAM_COLUMNS)
    )
    roles = {f"{column}_franchise": column for column in _TEAM_COLUMNS}
    joined = lookup_roles(
        teams,
        "id",
        Lookup(name_mapping, "team_name", "franchise", fits_broadcast(name_mapping)),
        roles,
    )
    resolved = with_columns(
        joined,
        **{role: f"coalesce({role}, {column})" for role, column in roles.items()},
    )
    # If both teams resolve to the same franchise, count both names but count the match only once.
    match_teams = resolved.selectExpr(
        "*",
        """stack(2, team1, team1_franchise, true,
                    team2, team2_franchise, NOT team2_franchise <=> team1_franchise
           ) AS (team_name, franchise, counted)""",
    )
    return aggregate_by(
        match_teams.filter("team_name IS NOT NULL"),
        ["franchise"],
        names_used="count(DISTINCT team_name)",
        matches="count_if(counted)",
        wins="count_if(counted AND winner_franchise = franchise)",
        toss_wins="count_if(counted AND toss_winner_franchise = franchise)",
    )
