"""Opposition-adjusted ratings, fitted iteratively over head-to-head matchups.

Matchups are aggregated and staged once. Each iteration joins them to the current ratings and
aggregates. Ratings are staged periodically to limit recomputation after an executor failure.
"""

from pyspark.sql import DataFrame

from starmart.functions.cricket import HAS_WINNER
from starmart.functions.measures import rate
from starmart.functions.text import known
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage

_ITERATIONS_PER_STAGE = 4
_OPPONENTS_PER_ROW = 1024
_OPPONENT_ROLE = {"batter": "bowler", "bowler": "batter"}


def fit_team_strengths(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths with the minorise-maximise update (Hunter, Annals of Statistics 2004).

    As a prior, each team gets one extra win and loss against an opponent of strength 1, which keeps
    estimates finite for unbeaten and winless teams.
    """
    pair_keys = ["least(team1, team2) AS team_a", "greatest(team1, team2) AS team_b"]
    exploded = with_columns(
        matches.filter(HAS_WINNER), team_name="explode(array(team1, team2))"
    )
    matchups = stage(
        aggregate_by(
            exploded,
            [*pair_keys, "team_name"],
            matches="count(*)",
            wins="count_if(winner = team_name)",
        )
    )

    teams = aggregate_by(
        matchups, ["team_name"], matches="sum(matches)", wins="sum(wins)", strength="1D"
    )
    for iteration in range(1, iterations + 1):
        teams = _update_strengths(matchups, teams.select("team_name", "strength"))
        if iteration % _ITERATIONS_PER_STAGE == 0:
            teams = stage(teams)
    return teams


def _update_strengths(matchups: DataFrame, strengths: DataFrame) -> DataFrame:
    """Run one update step. A window sums each pair's strengths, so the plan references `strengths` only once."""
    joined = skew_join(matchups, strengths, ["team_name"])
    return aggregate_by(
        with_columns(
            joined, pair_strength="sum(strength) OVER (PARTITION BY team_a, team_b)"
        ),
        ["team_name"],
        matches="sum(matches)",
        wins="sum(wins)",
        strength="(sum(wins) + 1) / (2 / (max(strength) + 1) + sum(matches / pair_strength))",
    )


def opposition_adjusted_rates(
    balls: DataFrame, iterations: int = 10, prior_balls: int = 60
) -> DataFrame:
    """Compute raw and opposition-adjusted runs per 100 balls for each batter and bowler.

    Batter and bowler effects are fitted alternately, each smoothed with `prior_balls` average pseudo-observations.
    To avoid shuffling names and totals in each iteration, player IDs and opponent lists are built once, and
    each player contributes a single value per opponent: the effect times the number of balls between them.
    """
    valid_balls = balls.filter(
        f"batsman_runs IS NOT NULL AND {known('batter', 'bowler')}"
    )
    matchups = stage(
        aggregate_by(
            valid_balls,
            ["batter", "bowler"],
            balls="count(*)",
            runs="sum(batsman_runs)",
        )
    )
    mean = f"{matchups.selectExpr('coalesce(sum(runs) / sum(balls), 0)').collect()[0][0]!r}D"

    players = {role: _index_players(matchups, role) for role in _OPPONENT_ROLE}
    opponents = _build_opponent_lists(matchups, players)
    effect = f"(runs - balls * {mean} - opposition) / (balls + {prior_balls})"

    def fit_effects(df: DataFrame, opposition_df: DataFrame) -> DataFrame:
        return with_columns(
            skew_join(df, opposition_df.hint("merge"), ["player"]), effect=effect
        )

    def propagate_effects(effects: DataFrame) -> DataFrame:
        contributions = effects.selectExpr(
            "effect", "inline(arrays_zip(opponent, shared_balls))"
        )
        return aggregate_by(
            contributions,
            ["opponent AS player"],
            opposition="sum(shared_balls * effect)",
        )

    opposition = {
        "batter": players["batter"].selectExpr("player", "0D AS opposition"),
        "bowler": propagate_effects(
            with_columns(
                with_columns(opponents["batter"], opposition="0D"), effect=effect
            )
        ),
    }
    for iteration in range(2, iterations + 1):
        opposition["batter"] = propagate_effects(
            fit_effects(opponents["bowler"], opposition["bowler"])
        )
        if iteration % _ITERATIONS_PER_STAGE == 0:
            opposition["batter"] = stage(opposition["batter"])
        opposition["bowler"] = propagate_effects(
            fit_effects(opponents["batter"], opposition["batter"])
        )

    def compute_rates(role: str) -> DataFrame:
        return fit_effects(players[role], opposition[role]).selectExpr(
            f"'{role}' AS role",
            f"{role} AS player_name",
            "balls",
            f"{rate('runs', 'balls', per=100)} AS raw_rate",
            f"100 * ({mean} + effect) AS adjusted_rate",
        )

    return compute_rates("batter").union(compute_rates("bowler"))


def _index_players(matchups: DataFrame, role: str) -> DataFrame:
    """Return each player in a role with totals, a `player` ID and their opponent list's bucket count (`parts`)."""
    num_buckets = f"ceil(count(*) / {_OPPONENTS_PER_ROW})"
    totals = aggregate_by(
        matchups, [role], balls="sum(balls)", runs="sum(runs)", parts=num_buckets
    )
    return stage(with_columns(totals, player="monotonically_increasing_id()"))


def _build_opponent_lists(
    matchups: DataFrame, players: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """For each role, return player totals with `opponent` and `shared_balls` arrays, bucketed to limit row size."""
    edges = matchups.selectExpr(*players, "balls AS shared_balls")
    for role, role_players in players.items():
        player_ids = role_players.selectExpr(
            role, f"player AS {role}_no", f"parts AS {role}_parts"
        )
        edges = skew_join(edges, player_ids.hint("merge"), [role]).drop(role)
    edges = stage(edges)

    def collect_opponents(role: str, opponent_role: str) -> DataFrame:
        keys = [
            f"{role}_no AS player",
            f"pmod(xxhash64({opponent_role}_no), {role}_parts) AS part",
        ]
        grouped = aggregate_by(
            edges,
            keys,
            met=f"collect_list(struct({opponent_role}_no AS opponent, shared_balls))",
        )
        adjacency = grouped.select("player", "met.opponent", "met.shared_balls")
        return stage(
            skew_join(
                adjacency,
                players[role].select("player", "balls", "runs").hint("merge"),
                ["player"],
            )
        )

    return {
        role: collect_opponents(role, opponent_role)
        for role, opponent_role in _OPPONENT_ROLE.items()
    }
