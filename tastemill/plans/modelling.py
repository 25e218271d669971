"""Plans that fit, tune, extend, save and promote models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import in_split
from tastemill.jobs import training
from tastemill.jobs.promotion import evaluate_challenger
from tastemill.model import explode_vectors, union_users_and_items
from tastemill.operators import als, tuning
from tastemill.operators.audit import find_shared_accounts
from tastemill.operators.biases import fit_biases
from tastemill.operators.evaluation import flag_hits, list_churn
from tastemill.operators.fold_in import fold_in_items
from tastemill.operators.ratings import filter_rating_events
from tastemill.operators.recommend import REPORT_LENGTH, with_catalog_details, recommend
from tastemill.sources import models
from tastemill.sources.dataset import Dataset
from tastemill.sources.scratch import materialize, new_scratch_path


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ALS model on the train split and return its user and item factors."""
    factors = als.train_many(
        Dataset(spark, data_dir).ratings.filter(in_split("train")), [als.AlsParams()]
    )
    return union_users_and_items(factors.users, factors.items).selectExpr(
        "side", "id", "n_ratings", "vectors[0] AS features"
    )


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ALS model on the train split and preview each requested user's top 20 unseen items."""
    data = Dataset(spark, data_dir)
    model = als.train(data.ratings.filter(in_split("train")))
    return with_catalog_details(
        recommend(
            model, data.ratings, data.catalog, data.requested_users, REPORT_LENGTH
        ),
        data.catalog,
    )


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all eight hyperparameter combinations, report each validation error and flag the best."""
    return tuning.grid_search(Dataset(spark, data_dir).ratings)


def train_and_publish_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a resumable job to tune hyperparameters, test and save the best model, and export its item factors."""
    return training.train_and_publish(
        Dataset(spark, data_dir).ratings, output or new_scratch_path(spark, "training")
    )


def tune_on_sample_and_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune on a 10% sample of users to reduce cost, then refit the best model on the full train split."""
    return training.tune_on_sample(
        Dataset(spark, data_dir).ratings, output or new_scratch_path(spark, "training")
    )


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error and its variability with 5-fold cross-validation."""
    return tuning.cross_validate(Dataset(spark, data_dir).ratings)


def als_time_backtest(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Backtest each quarter of ``year`` with a model trained only on earlier ratings."""
    return tuning.backtest(Dataset(spark, data_dir).ratings, year)


def als_convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the objective and validation error over 20 iterations, to help choose the iteration count."""
    return tuning.compute_convergence_curve(Dataset(spark, data_dir).ratings)


def als_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 20, 40, 60 and 80% of the ratings to measure how training size affects accuracy and coverage."""
    return tuning.compute_learning_curve(Dataset(spark, data_dir).ratings)


def train_without_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with and without shared accounts, and measure how excluding them affects the remaining users."""
    ratings = Dataset(spark, data_dir).ratings
    return tuning.run_account_ablation(ratings, find_shared_accounts(ratings))


def als_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start ALS from the stored item factors so the new factors stay comparable, and save the model."""
    data = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "model")
    models.save_model(
        als.continue_training(
            data.ratings.filter(in_split("train")), data.table("item_factors")
        ),
        output,
    )
    return explode_vectors(models.load_model(spark, output).both_sides(), "side", "id")


def warm_start_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the churn that a warm-started model would cause in each user's top 20, before rollout."""
    data = Dataset(spark, data_dir)
    new_model = als.continue_training(
        data.ratings.filter(in_split("train")), data.model.items
    )
    old_recs, new_recs = (
        recommend(model, data.ratings, data.catalog, k=REPORT_LENGTH)
        for model in (data.model, new_model)
    )
    return list_churn(old_recs, new_recs)


def implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items with implicit-feedback ALS, ignoring rating values, and flag hits in the held-out splits."""
    data = Dataset(spark, data_dir)
    train = data.ratings.filter(in_split("train"))
    recs = recommend(als.train_implicit(train), train, data.catalog, k=REPORT_LENGTH)
    return flag_hits(recs, data.ratings.filter(~in_split("train")))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases on the train split, to separate user rating tendencies from item quality."""
    return fit_biases(Dataset(spark, data_dir).ratings.filter(in_split("train")))


def fold_in_new_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute factors for rated items missing from the model, and save the extended model."""
    data = Dataset(spark, data_dir)
    new_items = materialize(fold_in_items(data.model, data.ratings))
    extended_model = replace(
        data.model, items=data.model.items.unionByName(new_items.drop("n_ratings"))
    )
    models.save_model(extended_model, output or new_scratch_path(spark, "model"))
    return explode_vectors(new_items, "item_id", also=["n_ratings"])


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on the full history and promote the new model only if it outperforms the stored one on live ratings."""
    data = Dataset(spark, data_dir)
    registry = models.ModelRegistry(
        spark, output or new_scratch_path(spark, "registry")
    ).bootstrap(data.model)
    version = evaluate_challenger(
        registry,
        data.ratings,
        filter_rating_events(data.table("rating_feed")).distinct(),
    )["candidate_version"]
    decision = registry.decisions().filter(F.col("candidate_version") == version)
    return decision.select("n_scored", "stored_rmse", "new_rmse", "promoted")


def save_and_reload_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the stored model, returning one row per reloaded factor value."""
    output = output or new_scratch_path(spark, "model")
    models.save_model(Dataset(spark, data_dir).model, output)
    loaded_model = models.load_model(spark, output)
    return explode_vectors(loaded_model.both_sides(), "side", "id").withColumn(
        "model_rank", F.lit(loaded_model.rank)
    )


SAVE_AND_RELOAD_MODEL_SQL = """
SELECT side, id, (generate_subscripts(features, 1) - 1)::INT AS factor_index, unnest(features) AS factor_value,
       len(features)::INT AS model_rank
FROM (
    SELECT 'user' AS side, user_id AS id, features FROM user_factors
    UNION ALL
    SELECT 'item', item_id, features FROM item_factors
)
"""


def export_item_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the item factors as JSON Lines for downstream use, and read the export back."""
    output = output or new_scratch_path(spark, "item-vectors")
    models.export_item_vectors(Dataset(spark, data_dir).table("item_factors"), output)
    return models.read_item_export(spark, output)
