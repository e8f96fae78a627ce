"""Single-pass batch scoring against a table of saved linear models, joined on ``model_id``.

Each model has a ``model_id``, an ``intercept`` and the arrays ``lambdas``, ``means``, ``scales`` and
``coefs`` in feature order. Spark broadcasts the models only if their files are small; otherwise it
uses a shuffle join and splits skewed partitions. Rows without a valid model are kept, with null
outputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastevin.functions.numeric import finite_or_null, quoted
from tastevin.functions.power import nonzero_exponent, yeo_johnson
from tastevin.models.linear import with_predictions

# SQL templates for one feature's parameters, which are sanitised once per model, not once per row.
_EXPONENT = finite_or_null("get(lambdas, {at})")
_EXPONENTS = {
    "_above": nonzero_exponent(_EXPONENT),
    "_below": nonzero_exponent(f"2 - {_EXPONENT}"),
}
_SCALE = "if(get(scales, {at}) = 0, 1D, " + finite_or_null("get(scales, {at})") + ")"
_WEIGHTS = {"_mean": "get(means, {at})", "_weight": f"get(coefs, {{at}}) / {_SCALE}"}


def power_transform(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace each feature with its power transform, or null if the result is not finite."""
    transformed_df = _join_and_transform(df, models_df, features, _EXPONENTS)
    finite_cols = {
        name: expr(finite_or_null(f"_value{pos}")) for pos, name in enumerate(features)
    }
    return transformed_df.withColumns(finite_cols).select(*map(quoted, df.columns))


def score(df: DataFrame, models_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` and ``score``, both null if a feature or model parameter is missing."""
    terms = [
        f"(_value{pos} - _mean{pos}) * _weight{pos}" for pos in range(len(features))
    ]
    transformed_df = _join_and_transform(df, models_df, features, _EXPONENTS | _WEIGHTS)
    scored_df = with_predictions(
        transformed_df, expr(" + ".join([*terms, "_intercept"]))
    )
    return scored_df.select(*map(quoted, df.columns), "prediction", "score")


def _join_and_transform(
    df: DataFrame,
    models_df: DataFrame,
    features: Sequence[str],
    param_templates: dict[str, str],
) -> DataFrame:
    """Left-join the model parameters and add the transformed features as ``_value<i>``."""
    param_exprs = [
        f"{template.format(at=pos)} AS {name}{pos}"
        for pos in range(len(features))
        for name, template in param_templates.items()
    ]
    value_exprs = [
        f"{yeo_johnson(name, f'_above{pos}', f'_below{pos}')} + 0 * {name} AS _value{pos}"
        for pos, name in enumerate(map(quoted, features))
    ]
    params_df = models_df.selectExpr(
        "model_id", "intercept AS _intercept", *param_exprs
    )
    # A negative exponent maps infinity to a finite value; adding 0 times the input makes it NaN.
    return df.join(params_df, "model_id", "left").selectExpr("*", *value_exprs)
