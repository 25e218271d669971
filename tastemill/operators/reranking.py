"""Second-stage reranking that blends a model's score with current mean ratings.

A stored model becomes stale, while mean ratings are cheap to refresh. A ridge regression on held-out
ratings learns a weight for each signal, and the blended score reranks the model's recommendations.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import score_desc
from tastemill.model import FactorModel
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.joins import join_dimension
from tastemill.operators.ratings import group_by_side
from tastemill.operators.recommend import REPORT_LENGTH
from tastemill.operators.windows import top_k_per_group
from tastemill.sources.scratch import materialize

SIGNALS = ("score", "user_mean", "item_mean")
PRIOR_RATINGS = 20


@dataclass(frozen=True)
class DampedMeans:
    """User and item (id, mean) tables, smoothed with ``PRIOR_RATINGS`` pseudo-ratings at the ``overall`` mean."""

    sides: dict[str, DataFrame]
    overall: float | None

    @classmethod
    def of(cls, ratings: DataFrame) -> "DampedMeans":
        totals = materialize(
            group_by_side(ratings).agg(
                F.count("*").alias("n"), F.sum("rating").alias("total")
            )
        )
        global_mean = totals.agg(F.sum("total") / F.sum("n")).first()[0]
        damped_mean = (F.col("total") + PRIOR_RATINGS * F.lit(global_mean)) / (
            F.col("n") + PRIOR_RATINGS
        )
        means_by_side = {
            side: materialize(
                totals.filter(F.col("side") == side)
                .select("id", damped_mean)
                .toDF(f"{side}_id", f"{side}_mean")
            )
            for side in ("user", "item")
        }
        return cls(means_by_side, global_mean)

    def attach(self, pairs: DataFrame, profile: DataFrame) -> DataFrame:
        """Add user_mean and item_mean columns. ``profile`` has the same ids as ``pairs`` and is cheap to scan."""
        for side, means in self.sides.items():
            joined = join_dimension(pairs, means, f"{side}_id", "left", profile=profile)
            pairs = joined.withColumn(
                f"{side}_mean", F.coalesce(f"{side}_mean", F.lit(self.overall))
            )
        return pairs


@dataclass(frozen=True)
class Blend:
    """A linear model over ``SIGNALS``. The intercept, ``constant``, is None if there were no rows to fit."""

    means: DampedMeans
    n_fitted: int
    constant: float | None
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        model: FactorModel,
        train: DataFrame,
        validation: DataFrame,
        reg_param: float = 1.0,
    ) -> "Blend":
        """Minimize the sum of squared errors on ``validation`` plus ``reg_param`` times the sum of squared weights.

        The intercept is not regularized, so the fit only needs centred sums from a single aggregation.
        """
        damped_means = DampedMeans.of(train)
        columns = [*SIGNALS, "rating"]
        n_rows, column_means, covariances = (
            damped_means.attach(model.score(validation), validation)
            .filter(F.isnotnull("user_mean"))
            .agg(
                F.count("*"),
                F.array(*map(F.avg, columns)),
                F.array(
                    *(
                        F.array(*(F.covar_pop(signal, column) for column in columns))
                        for signal in SIGNALS
                    )
                ),
            )
            .first()
        )
        if not n_rows:
            return cls(damped_means, 0, None, (0.0,) * len(SIGNALS))
        centred_sums = n_rows * np.array(covariances)
        weights = np.linalg.solve(
            centred_sums[:, :-1] + reg_param * np.eye(len(SIGNALS)), centred_sums[:, -1]
        )
        return cls(
            damped_means,
            n_rows,
            float(column_means[-1] - weights @ column_means[:-1]),
            tuple(weights.tolist()),
        )

    def report(self) -> DataFrame:
        """Return one row with the number of ratings fitted, the intercept and the weights."""
        weights = {
            f"{signal}_weight": weight for signal, weight in zip(SIGNALS, self.weights)
        }
        schema = f"n_fitted BIGINT, constant DOUBLE, {', '.join(f'{name} DOUBLE' for name in weights)}"
        row = {"n_fitted": self.n_fitted, "constant": self.constant, **weights}
        return create_local_dataframe(
            self.means.sides["user"].sparkSession, [row], schema
        )

    def rerank(self, recommendations: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
        """Return each user's top ``k`` recommendations by blended_score, or no rows if nothing was fitted."""
        recommendations = materialize(
            recommendations.select("user_id", "item_id", "score")
        )
        terms = (
            weight * F.col(signal) for signal, weight in zip(SIGNALS, self.weights)
        )
        blended = self.means.attach(recommendations, recommendations).withColumn(
            "blended_score", sum(terms, F.lit(self.constant))
        )
        order_by = [score_desc("blended_score"), "item_id"]
        top_k = top_k_per_group(
            blended.filter(F.isnotnull("blended_score")),
            "user_id",
            order_by,
            k,
            "rec_rank",
        )
        return top_k.select("user_id", "rec_rank", "item_id", "score", "blended_score")
