"""One-hot encoding with no cardinality limit. The category-to-index mapping is kept as a DataFrame."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stintwise.operators.lookup import attach
from stintwise.operators.running import total, with_running


def fit_category_slots(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign a zero-based `slot` to each `feature` and non-null `category`, in feature order, then by code point."""
    categories_df = (
        df.unpivot([], list(features), "feature", "category").dropna().distinct()
    )
    indexed_df = with_running(
        categories_df, ["feature"], ["category"], number=total(lit(1))
    )
    counts = indexed_df.selectExpr(
        *(f"count_if(feature = '{feature}')" for feature in features)
    ).first()
    offsets = " ".join(
        f"WHEN '{f}' THEN {offset}"
        for f, offset in zip(features, accumulate(counts, initial=0))
    )
    return indexed_df.selectExpr(
        "feature", "category", f"int(CASE feature {offsets} END + number - 1) AS slot"
    )


def with_category_slots(
    df: DataFrame, slots_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a sparse one-hot encoding: a `<feature>_slot` index column per feature, and the vector size as `width`.

    Null and unseen categories get a null slot.
    """
    for feature in features:
        lookup_df = slots_df.filter(col("feature") == feature).selectExpr(
            f"category AS {feature}", f"slot AS {feature}_slot"
        )
        df = attach(df, lookup_df, [feature])
    return df.withColumn("width", lit(slots_df.count()))
