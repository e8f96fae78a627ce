"""SQL expressions for literals, missing values and probabilities."""

from collections.abc import Iterable

INFINITY = "double('inf')"


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return f"double('{float(value)!r}')"


def to_double_array(columns: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"


def is_finite(value: str) -> str:
    """Check that ``value`` is not null, infinite or NaN. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND abs({value}) < {INFINITY})"


def all_finite(columns: Iterable[str]) -> str:
    """Check that all the named columns are non-null and finite."""
    return "(" + " AND ".join(is_finite(quoted(name)) for name in columns) + ")"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < {INFINITY}, {value}, NULL)"


def round_to_hundredths(value: str) -> str:
    """Convert ``value`` to a whole number of hundredths, rounding ties away from zero.

    Only values near a tie use ``round``, because its decimal arithmetic is slow.
    """
    nearest = f"rint(100 * {value})"
    return f"if(abs(100 * {value} - {nearest}) < 0.4D, {nearest}, rint(100 * round({value}, 2)))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the denominator is 0 or an input is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Compute ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * {numerator}, {denominator})"


def sigmoid(logit: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({logit}))))"


def predicted_class(score: str) -> str:
    """Predict 1 if the probability of class 1 exceeds 0.5, otherwise 0. Nulls propagate."""
    return f"int({score} > 0.5D)"
