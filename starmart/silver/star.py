"""Orchestrate the stages that build the silver star schema from the staging tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.session import run_concurrently
from starmart.silver.deliveries import clean_deliveries, store_clean_deliveries
from starmart.silver.dimensions import store_dimensions, top_up_players
from starmart.silver.facts import store_delivery_fact, store_match_fact
from starmart.silver.matches import store_clean_matches
from starmart.silver.variants import STANDARD, Variant
from starmart.storage.warehouse import Warehouse

# Named stages in execution order. Each reads the output of earlier stages.
Stages = dict[str, Callable[[Warehouse], object]]
StageRunner = Callable[[Stages], None]


def build_dimension_stages(
    raw: DataFrame,
    player_names: DataFrame | None,
    variant: Variant,
    strict: bool = False,
) -> Stages:
    """Return the stages that build the clean matches and all four dimensions from staged matches."""

    def load_clean_matches(warehouse: Warehouse) -> None:
        store_clean_matches(warehouse, raw, variant, strict)

    def load_dimensions(warehouse: Warehouse) -> None:
        source = (
            raw
            if variant.members_before_repair
            else warehouse.read(tables.MATCHES_CLEAN)
        )
        store_dimensions(warehouse, source, player_names, variant)

    if variant.members_before_repair:
        return {"dimensions": load_dimensions, "clean matches": load_clean_matches}
    return {"clean matches": load_clean_matches, "dimensions": load_dimensions}


def build_match_stages(
    raw: DataFrame, player_names: DataFrame | None, variant: Variant
) -> Stages:
    """Return the stages that build the match fact table and its dependencies from staged matches."""
    return {
        **build_dimension_stages(raw, player_names, variant),
        "match fact": partial(store_match_fact, variant=variant),
    }


def prepare_star_schema(
    run_stages: StageRunner,
    raw_matches: DataFrame,
    raw_deliveries: DataFrame,
    player_names: DataFrame | None,
    variant: Variant,
    strict: bool = False,
) -> None:
    """Run every stage except the delivery fact load. Independent stages run concurrently."""

    def run_match_stages() -> None:
        run_stages(build_dimension_stages(raw_matches, player_names, variant, strict))
        run_concurrently(
            raw_matches.sparkSession,
            lambda: run_stages(
                {"match fact": partial(store_match_fact, variant=variant)}
            ),
            lambda: run_stages(
                {
                    "player top-up": partial(
                        top_up_players, balls=clean_deliveries(raw_deliveries)
                    )
                }
            ),
        )

    delivery_stages = {
        "clean deliveries": partial(store_clean_deliveries, raw=raw_deliveries)
    }
    run_concurrently(
        raw_matches.sparkSession, run_match_stages, lambda: run_stages(delivery_stages)
    )


def finalize_star_schema(run_stages: StageRunner, variant: Variant) -> None:
    """Run the delivery fact stage, which depends on the clean deliveries and the extended player dimension."""
    run_stages({"delivery fact": partial(store_delivery_fact, variant=variant)})


def run_together(warehouse: Warehouse, stages: Stages) -> None:
    """Run stages in a single transaction, so that readers never see new dimensions with stale facts."""
    with warehouse.atomic() as txn:
        for run_stage in stages.values():
            run_stage(txn)


def store_star_schema(
    warehouse: Warehouse,
    raw_matches: DataFrame,
    raw_deliveries: DataFrame,
    player_names: DataFrame | None = None,
    variant: Variant = STANDARD,
) -> None:
    """Overwrite all eight silver tables atomically."""
    with warehouse.atomic() as txn:
        prepare_star_schema(
            partial(run_together, txn),
            raw_matches,
            raw_deliveries,
            player_names,
            variant,
        )
        finalize_star_schema(partial(run_together, txn), variant)
