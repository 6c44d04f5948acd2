"""Regression and additive-effects estimators. Both are saved as tables and scored with column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

_INTERCEPT = "intercept"
# Fixed L2 prior on the weights. It shrinks them on small datasets and keeps them finite under
# perfect separation. Its influence decreases as the row count grows.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Regression:
    """A linear or logistic regression saved in `table`. `features` are SQL expressions that must not be null."""

    table: str
    features: Mapping[str, str]
    logistic: bool = False

    def fit(self, warehouse: Warehouse, df: DataFrame, label: str) -> None:
        """Fit and save the weights, which are all 0 for empty input. `df` is scanned several times."""
        feature_names = list(self.features)
        weights = [0.0] * (len(feature_names) + 1)
        count = df.count()
        if count:
            columns = (
                f"double({sql}) AS {name}"
                for name, sql in {**self.features, "label": label}.items()
            )
            train_df = VectorAssembler(
                inputCols=feature_names, outputCol="features"
            ).transform(df.selectExpr(*columns))
            family = "binomial" if self.logistic else "gaussian"
            model = GeneralizedLinearRegression(
                family=family, regParam=_RIDGE_PENALTY / count, tol=1e-3
            ).fit(train_df)
            weights = [model.intercept, *model.coefficients]
        weights_table = pa.table(
            {"feature": [_INTERCEPT, *feature_names], "weight": weights}
        )
        warehouse.replace(self.table, warehouse.spark.createDataFrame(weights_table))

    def prediction(self, warehouse: Warehouse) -> str:
        """Return the saved model as a SQL expression over its input columns."""
        feature_exprs = {_INTERCEPT: "1", **self.features}
        weights = sorted(warehouse.read(self.table).collect())
        score = " + ".join(
            f"{weight!r}D * ({feature_exprs[feature]})" for feature, weight in weights
        )
        return f"(1 / (1 + exp(-({score}))))" if self.logistic else f"({score})"


@dataclass(frozen=True)
class AdditiveEffects:
    """Additive offsets from a baseline for each level of categorical factors, such as each batter.

    `factors` maps each column to its prior weight: the number of average pseudo-observations added to
    every level. This shrinks rare levels towards 0. Unseen levels are exactly 0.
    """

    table: str
    factors: Mapping[str, float]

    def fit(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Fit each factor to the residuals of the previous ones. Each row needs a `weight` and a summed `residual`.

        Residuals are staged between factors to avoid recomputing joins.
        """
        with warehouse.atomic() as txn:
            for index, (factor, prior) in enumerate(self.factors.items()):
                df = stage(df) if index else df
                effects = aggregate_by(
                    df, [factor], effect=f"sum(residual) / (sum(weight) + {prior})"
                )
                joined = skew_join(
                    df, txn.replace(f"{self.table}_{factor}", effects), [factor], "left"
                )
                df = with_columns(
                    joined, residual="residual - weight * coalesce(effect, 0)"
                ).drop("effect", factor)

    def levels(self, warehouse: Warehouse, factor: str) -> DataFrame:
        """Read the saved `effect` for each level of a factor."""
        return warehouse.read(f"{self.table}_{factor}")

    def added_to(
        self, warehouse: Warehouse, df: DataFrame, column: str, *factors: str
    ) -> DataFrame:
        """Add the saved effects of the given factors (all by default) to `column`."""
        for factor in factors or self.factors:
            joined = skew_join(df, self.levels(warehouse, factor), [factor], "left")
            df = with_columns(
                joined, **{column: f"{column} + coalesce(effect, 0)"}
            ).drop("effect")
        return df
