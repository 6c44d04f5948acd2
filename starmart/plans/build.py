"""Resumable full build of the warehouse from source files.

Each build has its own work area, where it checkpoints every completed stage together with that
stage's tables. Readers see the previous warehouse until the last stage completes, and the build is
marked complete only after the new one is published. A build restarted with the same input resumes
in its work area; with different input it starts from scratch.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from starmart import tables
from starmart.bronze.loads import (
    DELIVERY_FILES,
    MATCH_FILES,
    SourceFileSpec,
    load_files,
    load_quoted_files,
)
from starmart.gold.marts import publish_marts
from starmart.operators.constraints import require_no_violations
from starmart.operators.relational import aggregate_by, union_all
from starmart.quality.gate import build_width_report
from starmart.session import run_concurrently
from starmart.silver.dimensions import DUPLICATE_FULL_NAMES, report_repeated_full_names
from starmart.silver.star import Stages, finalize_star_schema, prepare_star_schema
from starmart.silver.variants import STANDARD, Variant
from starmart.storage.warehouse import Warehouse

WIDTH_VIOLATIONS = "audit.over_long_values"

_PENDING_BUILD = "open build"


@dataclass(frozen=True)
class WarehouseBuild:
    """A build of `warehouse` from two file locations and, optionally, a curated player list.

    `quoted` honours CSV quotes while staging. `strict` fails the build, before anything is published, if a
    match row would be quarantined, IDs conflict, a value is too long or two players share a full name.
    """

    warehouse: Warehouse
    match_files: str
    delivery_files: str
    player_names: DataFrame | None = None
    variant: Variant = STANDARD
    quoted: bool = False
    strict: bool = False

    def run(self) -> None:
        """Run all pending stages, then publish ten tables and three views."""
        work = self.prepare()
        run_concurrently(
            work.spark,
            lambda: finalize_star_schema(
                partial(_run_pending_stages, work), self.variant
            ),
            lambda: _run_pending_stages(
                work,
                {
                    "width report": _write_width_report,
                    "name report": report_repeated_full_names,
                },
            ),
        )
        if self.strict:
            name_violations = {
                "fullname_clash": work.read(DUPLICATE_FULL_NAMES).count()
            }
            require_no_violations(
                "the build",
                {**dict(work.read(WIDTH_VIOLATIONS).collect()), **name_violations},
            )
        with self.warehouse.atomic() as txn:
            txn.adopt(work)
            publish_marts(txn)
        self.warehouse.set_note(_PENDING_BUILD, None)

    def prepare(self) -> Warehouse:
        """Run the stages that precede the delivery fact table, without publishing. Returns the work area."""
        work = self._open()
        staged_dfs = run_concurrently(
            work.spark,
            lambda: self._stage(work, MATCH_FILES, self.match_files),
            lambda: self._stage(work, DELIVERY_FILES, self.delivery_files),
        )
        prepare_star_schema(
            partial(_run_pending_stages, work),
            *staged_dfs,
            self.player_names,
            self.variant,
            self.strict,
        )
        return work

    def _stage(
        self, work: Warehouse, file_spec: SourceFileSpec, location: str
    ) -> DataFrame:
        load_fn = load_quoted_files if self.quoted else load_files
        _run_pending_stages(
            work,
            {f"stage {file_spec.name}": lambda txn: load_fn(txn, file_spec, location)},
        )
        return work.read(file_spec.table)

    def _open(self) -> Warehouse:
        fingerprint = self._fingerprint()
        build_state = self.warehouse.note(_PENDING_BUILD)
        if build_state is None or build_state["input"] != fingerprint:
            build_state = {"input": fingerprint, "area": f"build-{uuid4().hex}"}
            self.warehouse.set_note(_PENDING_BUILD, build_state)
        return self.warehouse.work_area(build_state["area"])

    def _fingerprint(self) -> str:
        """Hash the input files' paths, sizes and modification times, the player list and the build options."""
        hash_dfs = [
            self.warehouse.spark.read.load(
                location, "binaryFile", recursiveFileLookup=True
            ).selectExpr(
                f"{source_id} AS source",
                "xxhash64(path, length, modificationTime) AS hash",
            )
            for source_id, location in enumerate(
                [self.match_files, self.delivery_files]
            )
        ]
        if self.player_names is not None:
            hash_dfs.append(
                self.player_names.selectExpr(
                    f"{len(hash_dfs)} AS source", "xxhash64(*) AS hash"
                )
            )
        checksums = aggregate_by(
            union_all(hash_dfs), ["source"], entries="count(*)", hash="bit_xor(hash)"
        ).collect()
        payload = (
            sorted(map(tuple, checksums)),
            self.variant,
            self.quoted,
            self.strict,
        )
        return hashlib.sha256(repr(payload).encode()).hexdigest()


def build_warehouse(
    warehouse: Warehouse,
    match_files: str,
    delivery_files: str,
    player_names: DataFrame | None = None,
    variant: Variant = STANDARD,
) -> None:
    """Build or rebuild every layer from the source files, resuming an unfinished build of the same input."""
    WarehouseBuild(warehouse, match_files, delivery_files, player_names, variant).run()


def _run_pending_stages(work: Warehouse, stages: Stages) -> None:
    for name, stage_fn in stages.items():
        if not work.note(f"finished {name}"):
            with work.atomic() as txn:
                stage_fn(txn)
                txn.set_note(f"finished {name}", True)


def _write_width_report(work: Warehouse) -> None:
    work.replace(
        WIDTH_VIOLATIONS,
        build_width_report(
            work.read(tables.MATCHES_CLEAN), work.read(tables.DELIVERIES_CLEAN)
        ),
    )
