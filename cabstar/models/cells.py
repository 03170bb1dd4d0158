"""Fit a linear model to trips pre-aggregated into weighted cells.

A cell groups trips that share every categorical value and the same narrow bin of every numeric
feature. The trips are scanned once, and the optimiser iterates over a table whose size is bounded
by feature cardinality rather than by the amount of history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.rows import explode_records
from cabstar.functions.trips import trip_count
from cabstar.operators.joins import broadcast_if_small
from cabstar.operators.ranks import with_cumulative_counts
from cabstar.periods import Period
from cabstar.session import materialize, create_small_dataframe

# Models train on an extract's earlier months and score this month onward.
FIRST_SCORED_PERIOD = Period(2023, 10)

_INDEX_BANDS = 256
_EFFECTS_SCHEMA = {"name": "string", "place": "bigint", "effect": "double"}


def split_by_period(
    trips: DataFrame, first_scored_period: Period
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those before the period and the rest. Both filters allow partition pruning."""
    year, month = first_scored_period
    is_earlier = (F.col("year") < year) | (
        (F.col("year") == year) & (F.col("month") < month)
    )
    return trips.filter(is_earlier), trips.filter(~is_earlier)


@dataclass(frozen=True)
class Features:
    """A model's input columns: categorical features, and numeric features with their bin widths."""

    categories: Sequence[str]
    band_widths: Mapping[str, float]

    def cells(
        self, trips: DataFrame, label: Column, split_by_label: bool = False
    ) -> DataFrame:
        """Aggregate trips into cells with a ``trips`` count, numeric feature means and mean ``label``."""
        bins = [
            F.floor(F.col(name) / width) for name, width in self.band_widths.items()
        ]
        label_keys = [label.alias("label_class")] if split_by_label else []
        means = (F.avg(name).alias(name) for name in self.band_widths)
        grouped = trips.groupBy(*self.categories, *bins, *label_keys)
        cells = grouped.agg(trip_count(), F.avg(label).alias("label"), *means)
        return materialize(
            cells.select(*self.categories, *self.band_widths, "trips", "label")
        )

    def with_linear_score(
        self, trips: DataFrame, cells: DataFrame, estimator: Estimator
    ) -> DataFrame:
        """Fit the estimator to the cells, and add its ``linear_score`` to the trips.

        Every categorical value gets its own coefficient, however rare it is; regularization shrinks
        those with few trips. Null and unseen values contribute zero. Values and their effects are
        kept in DataFrames, and only the fitted coefficients are collected to the driver.
        """
        category_index = self._index(cells)
        index_cols = [f"{name}_place" for name in self.categories]
        numeric_cols = list(self.band_widths)
        one_hot_cols = [f"{name}_flags" for name in self.categories]
        stages = [
            # The encoder drops its last category. With ``keep``, that is the extra one for invalid values.
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
            ),
            estimator,
        ]
        indexed_cells = materialize(self._looked_up(cells, category_index, "place"))
        encoder, _, model = Pipeline(stages=stages).fit(indexed_cells).stages

        coefficients = iter(model.coefficients.toArray().tolist())
        score = F.lit(model.intercept) + sum(
            F.col(name) * next(coefficients) for name in numeric_cols
        )
        effect_rows = [
            (name, index, next(coefficients))
            for name, size in zip(self.categories, encoder.categorySizes)
            for index in range(size)
        ]
        effects = category_index.join(
            create_small_dataframe(cells.sparkSession, effect_rows, _EFFECTS_SCHEMA),
            ["name", "place"],
        )
        effect_cols = [f"{name}_effect" for name in self.categories]
        scored = self._looked_up(trips, materialize(effects), "effect")
        return scored.withColumn(
            "linear_score", score + sum(map(F.col, effect_cols))
        ).drop(*effect_cols)

    def _index(self, cells: DataFrame) -> DataFrame:
        """Assign a 1-based index (``place``) to each ``value`` of each categorical feature (``name``)."""
        records = (
            {"name": name, "value": F.col(name).cast("string")}
            for name in self.categories
        )
        values = (
            cells.select(explode_records(records))
            .dropna()
            .distinct()
            .withColumn("copies", F.lit(1))
        )
        bucket = F.pmod(F.xxhash64("value"), F.lit(_INDEX_BANDS))
        with_sort_key = values.withColumn("order", F.struct(bucket, "value"))
        ranked = with_cumulative_counts(with_sort_key, ["name"], "order", bucket)
        return materialize(
            ranked.selectExpr("name", "value", "rows_before + 1 AS place")
        )

    def _looked_up(
        self, df: DataFrame, lookup_df: DataFrame, lookup_col: str
    ) -> DataFrame:
        """Add ``<category>_<lookup_col>`` for each categorical feature, using 0 for unmatched values."""
        lookup_df = broadcast_if_small(lookup_df)
        for name in self.categories:
            category_lookup = lookup_df.filter(F.col("name") == name).select(
                "value", lookup_col
            )
            df = (
                df.join(
                    category_lookup,
                    F.col(name).cast("string") == F.col("value"),
                    "left",
                )
                .withColumn(f"{name}_{lookup_col}", F.coalesce(lookup_col, F.lit(0)))
                .drop("value", lookup_col)
            )
        return df
