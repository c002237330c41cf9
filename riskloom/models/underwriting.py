"""Default risk modelling on application features, which unlike the modelling tables have many missing values and typos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_null, is_binary
from riskloom.functions.text import normalize_text
from riskloom.models.encoding import VECTOR_COL, Encoding
from riskloom.models.learners import Learner, Logistic, predict
from riskloom.models.matrix import require_both_classes
from riskloom.models.split import StratifiedSplit
from riskloom.operators.distributions import compute_exact_quantiles
from riskloom.operators.features import require_no_leakage
from riskloom.sources.datasets import LABEL

# Regularise strongly: features are highly correlated and a new lender has few labels. The effect shrinks with more data.
UNDERWRITING_LEARNER = Logistic(penalty=100.0)

# Numerical values are clipped to the outer two training set quantiles, and missing values are imputed with the median.
WINSORIZATION_QUANTILES = (0.01, 0.5, 0.99)


def split_applications(applications_df: DataFrame) -> tuple[DataFrame, StratifiedSplit]:
    """Add ``split_name``: train or test for applications with a known outcome, and ``new`` for the others."""
    split = StratifiedSplit.fit(
        applications_df.filter(is_binary(F.col(LABEL))), "application_id"
    )
    return (
        split.assign(applications_df).fillna("new", "split_name").drop("fold_no"),
        split,
    )


def estimate_default_risk(
    applications_df: DataFrame,
    feature_cols: Sequence[str],
    learner: Learner = UNDERWRITING_LEARNER,
) -> DataFrame:
    """Train a model and score every application, replacing ``feature_cols`` with ``split_name`` and ``estimated_pd``.

    All fitting uses the training set only. The input is read several times, so it should be materialized.
    """
    require_no_leakage(feature_cols)
    split_df, split = split_applications(applications_df)
    require_both_classes(split.class_sizes())

    is_train = F.col("split_name") == "train"
    feature_exprs = _impute_and_winsorize_features(
        split_df.filter(is_train).select(*feature_cols)
    )
    cleaned_df = split_df.withColumns(feature_exprs)
    encoding = Encoding.fit(cleaned_df.filter(is_train).select(*feature_exprs))
    encoded_df = encoding.encode(cleaned_df, "application_id").drop(
        *feature_exprs, "features"
    )
    return predict(
        learner.fit(encoded_df.filter(is_train), split.class_sizes()), encoded_df
    ).drop(VECTOR_COL)


def _impute_and_winsorize_features(train_df: DataFrame) -> dict[str, Column]:
    """Build column expressions that impute and winsorize the features.

    Each numerical feature also gets a missing-value indicator. Every category is kept, however rare; only case and
    whitespace are normalised, and null strings become empty strings.
    """
    categorical = [name for name, data_type in train_df.dtypes if data_type == "string"]
    numerical = [name for name in train_df.columns if name not in categorical]
    quantiles = compute_exact_quantiles(train_df, numerical, WINSORIZATION_QUANTILES)
    feature_exprs = {
        name: F.coalesce(normalize_text(name), F.lit("")) for name in categorical
    }
    for name in numerical:
        value, (lower, median, upper) = finite_or_null(F.col(name)), quantiles.get(
            name, (0.0, 0.0, 0.0)
        )
        feature_exprs[name] = F.least(
            F.greatest(F.coalesce(value, F.lit(median)), F.lit(lower)), F.lit(upper)
        )
        feature_exprs[f"{name}_is_missing"] = value.isNull().cast("double")
    return feature_exprs
