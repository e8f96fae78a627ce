"""The Yeo-Johnson (2000) power transform for positive and negative values.

With exponent L, a value x >= 0 becomes ``expm1(L * log1p(x)) / L``. Negative values mirror
positive ones, using exponent 2 - L.
"""

# Small enough to match the transform's limit at exponent zero, the logarithm, to full precision.
MIN_EXPONENT = 1e-20


def signed_log(value: str) -> str:
    """Compute ``sign(x) * ln(1 + |x|)``, the scale on which the transform is an exponential."""
    return f"(signum({value}) * log1p(abs({value})))"


def nonzero_exponent(exponent: str) -> str:
    """Replace a near-zero exponent with ``MIN_EXPONENT``, so zero needs no special case."""
    return f"if(abs({exponent}) < {MIN_EXPONENT}D, {MIN_EXPONENT}D, {exponent})"


def yeo_johnson(value: str, pos_exponent: str, neg_exponent: str) -> str:
    """Apply the transform, given non-zero exponents for non-negative and negative values."""
    return (
        f"if({value} < 0, -expm1({neg_exponent} * log1p(-{value})) / {neg_exponent},"
        f" expm1({pos_exponent} * log1p({value})) / {pos_exponent})"
    )
