"""Repair rows whose columns were shifted right by delimiters embedded in a value.

These rows were split on every comma, with the surplus fields left in the last column. Each shift
appends the next field to the value that was split and moves all later fields one column to the left.
Any number of shifts is just an offset into the row's own fields, so the repair is a projection and
needs no recursion or shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.functions.parsing import is_number
from starmart.functions.text import known
from starmart.operators.relational import with_columns


@dataclass(frozen=True)
class ShiftRule:
    """A repair rule: `absorb` is the column that may contain commas; `probe` is a later one that must be numeric."""

    columns: tuple[str, ...]
    absorb: str
    probe: str
    max_shifts: int = 5

    def __post_init__(self) -> None:
        if (
            not self.columns.index(self.absorb)
            < self.columns.index(self.probe)
            < len(self.columns) - 1
        ):
            raise ValueError(
                "the probe must lie between the absorbing column and the last column"
            )
        if self.max_shifts < 1:
            raise ValueError("max_shifts must be at least 1")

    @property
    def movable(self) -> tuple[str, ...]:
        """The `absorb` column and all columns after it."""
        return self.columns[self.columns.index(self.absorb) :]


def misaligned(probe: str) -> str:
    """Return a SQL predicate that is true if `probe` is present but not numeric. It never evaluates to null."""
    return f"({known(probe)} AND NOT {is_number(probe)})"


def surplus_fields(rule: ShiftRule) -> str:
    """Return a SQL expression counting a staged row's fields beyond the expected columns."""
    last_col = rule.columns[-1]
    return f"coalesce(octet_length({last_col}) - octet_length(replace({last_col}, ',')), 0)"


def find_shifted_rows(df: DataFrame, rule: ShiftRule) -> DataFrame:
    """Return the rows whose probe column is misaligned."""
    return df.filter(misaligned(rule.probe))


def count_shifts(df: DataFrame, rule: ShiftRule) -> DataFrame:
    """Add `shifts`: the number of shifts needed to realign the probe column, capped at `rule.max_shifts`."""
    probe_index = rule.movable.index(rule.probe)
    candidates = [
        *rule.movable[:-1],
        *(f"_fields[{len(rule.movable) - 1 + n}]" for n in range(rule.max_shifts)),
    ]
    when_clauses = (
        f"WHEN NOT {misaligned(candidates[probe_index + n])} THEN {n}"
        for n in range(rule.max_shifts)
    )
    shifts_expr = f"CASE {' '.join(when_clauses)} ELSE {rule.max_shifts} END AS shifts"
    return _with_fields(df, rule).selectExpr(*df.columns, shifts_expr)


def apply_shifts(
    df: DataFrame, rule: ShiftRule, shifts_col: str = "shifts"
) -> DataFrame:
    """Shift each row's fields left by the count in `shifts_col`. Any null fragment makes the `absorb` column null."""
    last_col = rule.columns[-1]
    fragments = f"slice(_fields, 1, {shifts_col} + 1)"
    exprs = {
        column: f"_fields[{i} + {shifts_col}]" for i, column in enumerate(rule.movable)
    }
    exprs[rule.absorb] = (
        f"if(sort_array({fragments})[0] IS NULL, NULL, array_join({fragments}, ','))"
    )
    exprs[last_col] = (
        f"if({shifts_col} = 0, {last_col}, coalesce(get(split({last_col}, ',', {shifts_col} + 1), {shifts_col}), ''))"
    )
    return _with_fields(df, rule).selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in df.columns)
    )


def repair_shift(df: DataFrame, rule: ShiftRule) -> DataFrame:
    """Return all rows, realigned where needed, with the number of `shifts` applied."""
    return apply_shifts(count_shifts(df, rule), rule)


def repair_by_surplus(df: DataFrame, rule: ShiftRule) -> DataFrame:
    """Like `repair_shift`, but shift once per surplus field instead of testing the probe column.

    The shift count is uncapped and unaffected by invalid or missing probe values. Lines truncated before
    the last column have no surplus to count, so they fall back to the probe. The `misaligned` column
    flags rows whose probe value is still invalid.
    """
    counted_df = with_columns(
        count_shifts(df, rule),
        shifts=f"if({rule.columns[-1]} IS NULL, shifts, {surplus_fields(rule)})",
    )
    return with_columns(
        apply_shifts(counted_df, rule), misaligned=misaligned(rule.probe)
    )


def repair_trace(df: DataFrame, rule: ShiftRule) -> DataFrame:
    """Return each row's state at every repair `step`, starting from 0. `is_last` marks the final step."""
    steps_df = apply_shifts(
        with_columns(count_shifts(df, rule), step="explode(sequence(0, shifts))"),
        rule,
        "step",
    )
    return with_columns(
        steps_df, misaligned=misaligned(rule.probe), is_last="step = shifts"
    ).drop("shifts")


def _with_fields(df: DataFrame, rule: ShiftRule) -> DataFrame:
    """Add `_fields`: an array of the movable values with surplus fields split out, right-padded with empty strings."""
    *leading_cols, last_col = rule.movable
    surplus = f"coalesce(split({last_col}, ','), array(NULL))"
    padding = f"array_repeat('', {rule.max_shifts})"
    return df.selectExpr(
        "*",
        f"concat(array({', '.join(leading_cols)}), {surplus}, {padding}) AS _fields",
    )
