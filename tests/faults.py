"""Fault injection for crashing a job at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest

from starmart.storage.catalog import Catalog


@contextmanager
def crash_after_catalog_statements(statements: int):
    """Fail every catalog statement after the first `statements`. Yields a list that collects the failed ones."""
    original_execute = Catalog._execute
    counter = count()
    failed_statements = []

    def execute_or_crash(self, statement):
        if next(counter) >= statements:
            failed_statements.append(statement)
            raise OSError("simulated crash")
        original_execute(self, statement)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Catalog, "_execute", execute_or_crash)
        try:
            yield failed_statements
        except OSError:
            if not failed_statements:
                raise
