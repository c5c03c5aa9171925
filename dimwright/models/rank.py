"""Predict membership rank from history to impute missing ranks in staged changes and flag suspect ones."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    signum,
    upper,
)

from dimwright.functions.rows import all_not_null
from dimwright.functions.times import days_between, timestamp_literal
from dimwright.sources.scratch import materialize, scratch_scope
from dimwright.specs import CHANGED_AT, EFFECTIVE

_STEPS_PER_DOUBLING = 6
_MISSING_SENTINEL = -1000.0
_TREE_DEPTH = 6


def _signed_log_bucket(value: Column) -> Column:
    """Bucket a value on a signed log scale, mapping null to a sentinel far below all other buckets."""
    bucket = floor(log2(F.abs(value.cast("double")) + 1) * _STEPS_PER_DOUBLING)
    return coalesce(signum(value) * bucket, lit(_MISSING_SENTINEL))


def _numeric_features() -> dict[str, Column]:
    return {
        "_points": _signed_log_bucket(col("points")),
        "_age": _signed_log_bucket(days_between("created_on", CHANGED_AT)),
    }


def _categorical_features() -> dict[str, Column]:
    """Build the categorical features, treating null as its own category.

    The column name prefix distinguishes null from the empty string, which the encoder would reject.
    """
    return {
        f"_{name}": concat_ws("=", lit(name), upper(name))
        for name in ("payment", "role")
    }


@dataclass(frozen=True)
class RankModel:
    """A decision tree that predicts rank from points, account age, payment method and role."""

    steps: PipelineModel

    @classmethod
    @scratch_scope()
    def learn(cls, versions: DataFrame) -> Self:
        """Train on all rows with a non-null rank. Rank, payment method and role categories come from those rows.

        Features are bucketed, so one pass aggregates any amount of history into a small table of weighted feature
        combinations, which tree training then scans repeatedly. Tree depth grows with the number of distinct ranks.
        """
        features = _numeric_features() | _categorical_features()
        training_df = materialize(
            versions.where(all_not_null("rank"))
            .withColumns(features)
            .groupBy(*features, "rank")
            .count()
        )
        if training_df.isEmpty():
            raise ValueError("there are no rows with a rank to learn from")
        label_indexer = StringIndexer(
            inputCol="rank", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(training_df)
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in _categorical_features()]
            for suffix in ("code", "flags")
        )
        depth = _TREE_DEPTH + 2 * max(
            0, (len(label_indexer.labels) - 1).bit_length() - 2
        )
        stages = [
            StringIndexer(
                inputCols=list(_categorical_features()),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*_numeric_features(), *one_hot_cols], outputCol="features"
            ),
            DecisionTreeClassifier(
                weightCol="count",
                impurity="entropy",
                maxDepth=min(depth, 30),
                maxBins=256,
                seed=0,
            ),
        ]
        pipeline_model = Pipeline(stages=stages).fit(
            label_indexer.transform(training_df)
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_rank",
            labels=label_indexer.labels,
        )
        return cls(PipelineModel([*pipeline_model.stages, label_decoder]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rank``, which is never null."""
        scored_df = self.steps.transform(
            df.withColumns(_numeric_features() | _categorical_features())
        )
        return scored_df.select(*df.columns, "predicted_rank")


def impute_ranks(
    stage: DataFrame, accounts: DataFrame, learn_before: datetime
) -> DataFrame:
    """Train on history before ``learn_before``, predict a rank for each staged change and impute missing ranks."""
    model = RankModel.learn(
        accounts.where(col(EFFECTIVE) < timestamp_literal(learn_before))
    )
    return model.predict(stage).withColumn(
        "filled_rank", coalesce("rank", "predicted_rank")
    )
