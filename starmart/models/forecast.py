"""Forecast the match winner at the toss from each team's past results and which team bats second."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cricket import HAS_WINNER
from starmart.models.fitting import Regression
from starmart.operators.relational import with_columns, aggregate_by
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

TEAM_FORM = "models.team_form"

# Half-life of a result's weight, and the number of neutral pseudo-matches used to smooth each team's form.
_HALF_LIFE_DAYS = 4 * 365
_PRIOR_MATCHES = 10

_MODEL = Regression(
    "models.match_winner",
    {"form": "team1_form - team2_form", "chasing": "team1_chases"},
    logistic=True,
)


def build_fixtures(matches: DataFrame) -> DataFrame:
    """Return the features known at the toss and the outcome for each match with a date and a winner."""
    toss_sign = "CASE toss_winner WHEN team1 THEN 1 WHEN team2 THEN -1 ELSE 0 END"
    decision_sign = (
        "CASE toss_decision WHEN 'field' THEN 1 WHEN 'bat' THEN -1 ELSE 0 END"
    )
    return matches.filter(f"match_date IS NOT NULL AND {HAS_WINNER}").selectExpr(
        "id AS match_id",
        "match_date",
        "team1",
        "team2",
        f"{toss_sign} * {decision_sign} AS team1_chases",
        "winner = team1 AS team1_won",
    )


def fit_forecast(warehouse: Warehouse, results: DataFrame) -> None:
    """Save each team's recency-weighted record, then fit and save the match winner model."""
    with_age = results.withColumn(
        "age", F.datediff(results.select(F.max("match_date")).scalar(), "match_date")
    )
    weighted = with_columns(with_age, weight=f"pow(0.5, age / {_HALF_LIFE_DAYS})")
    margins = with_columns(weighted, margin="if(team1_won, weight, -weight)")
    unpivoted = margins.selectExpr(
        "weight", "stack(2, team1, margin, team2, -margin) AS (team_name, margin)"
    )
    with warehouse.atomic() as txn:
        totals = txn.replace(
            TEAM_FORM,
            aggregate_by(
                unpivoted, ["team_name"], net="sum(margin)", played="sum(weight)"
            ),
        )
        _MODEL.fit(txn, stage(_with_form(margins, totals)), "team1_won")


def forecast_winners(warehouse: Warehouse, fixtures: DataFrame) -> DataFrame:
    """Predict `team1_probability` for each fixture with the saved model. Unseen teams are treated as average."""
    features = _with_form(
        with_columns(fixtures, weight="0D", margin="0D"), warehouse.read(TEAM_FORM)
    )
    probability = f"{_MODEL.prediction(warehouse)} AS team1_probability"
    return features.selectExpr("match_id", "team1", "team2", "team1_won", probability)


def _with_form(matches: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Add each team's net wins per match, excluding the current match's result to avoid target leakage."""
    for team_col, own_margin in (("team1", "margin"), ("team2", "-margin")):
        form = f"coalesce((net - ({own_margin})) / (played - weight + {_PRIOR_MATCHES}), 0)"
        joined = matches.join(
            team_totals.withColumnRenamed("team_name", team_col), team_col, "left"
        )
        matches = with_columns(joined, **{f"{team_col}_form": form}).drop(
            "net", "played"
        )
    return matches
