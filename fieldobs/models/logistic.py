"""Logistic regression for small feature sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from fieldobs.functions.numbers import double
from fieldobs.sources.scratch import materialize

# L2 regularisation keeps the weights finite when the classes are perfectly separable.
_RIDGE = 1e-4

# Cap the training sample: the solver makes many passes, and a model this small doesn't benefit from more rows.
MAX_ROWS = 10_000_000


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LogOdds:
    """A fitted linear predictor over named columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        most_rows: int = MAX_ROWS,
    ) -> "LogOdds":
        """Regress the binary ``label`` on the feature columns, downsampling to about ``most_rows`` rows if needed.

        One all-zero row is added per class so that fitting succeeds even on empty or single-class input.
        """
        labelled = df.selectExpr(f"double({label}) AS label", *features)
        sample = labelled.sample(min(1.0, most_rows / max(labelled.count(), 1)), seed=0)
        dummy_rows = df.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", *["0D"] * len(features)
        )
        examples = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(sample.union(dummy_rows))
        model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(
            materialize(examples.select("label", "features"))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def column(self) -> Column:
        terms = (f"{double(weight)} * {name}" for name, weight in self.weights.items())
        return expr(" + ".join([double(self.intercept), *terms]))
