"""SQL expression builders for sums and rates."""


def total(expr: str) -> str:
    """Sum an expression, treating nulls as 0. Returns 0 if every value is null."""
    return f"coalesce(sum({expr}), 0)"


def rate(numerator: str, denominator: str, per: int = 1) -> str:
    """Compute `per * numerator / denominator` as a double, or null if the denominator is 0."""
    return f"try_divide({per}D * ({numerator}), {denominator})"


def rounded_rate(
    numerator: str, denominator: str, per: int = 1, places: int = 2
) -> str:
    """Compute `rate` for integers and a positive denominator, rounding half away from zero.

    Uses integer division to avoid floating-point error. With a double, ties such as 29 runs off
    1,200 balls (0.145 per over) could round either way depending on their binary representation.
    """
    scale_factor = 10**places
    scaled_numerator = (
        f"abs(CAST({numerator} AS decimal(20, 0))) * {2 * per * scale_factor}"
    )
    return f"(if({numerator} < 0, -1, 1) * (({scaled_numerator} + ({denominator})) DIV (2 * ({denominator}))) / {scale_factor}D)"


def clamp(expr: str, lower_bound: float, upper_bound: float) -> str:
    """Clamp an expression to the given inclusive bounds."""
    return f"least(greatest({expr}, {lower_bound}), {upper_bound})"
