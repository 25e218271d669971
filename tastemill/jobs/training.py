"""Model training: run a grid search, evaluate and save the best model, and export its item vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import DEFAULT_SPLIT, SplitRule, in_split
from tastemill.model import FactorModel, ModelSet, union_users_and_items
from tastemill.operators import als, tuning
from tastemill.operators.als import AlsParams
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.joins import filter_by_keys
from tastemill.operators.ratings import compute_training_stats, sample_users
from tastemill.sources import files
from tastemill.sources.models import export_item_vectors, load_model, save_model
from tastemill.sources.scratch import materialize
from tastemill.sources.table import Table

# Output subdirectories of a training run. The summary is written last and marks the run as complete.
OUTPUTS = ("cells", "grid", "model", "item_vectors", "summary")


class NoUsableModelError(RuntimeError):
    """Raised when no model in the grid can be evaluated on the validation split."""


def train_and_publish(
    ratings: DataFrame,
    output: str,
    grid: Sequence[AlsParams] = tuning.DEFAULT_GRID,
    overwrite: bool = False,
    split: SplitRule = DEFAULT_SPLIT,
    inputs: dict | None = None,
) -> DataFrame:
    """Run the training pipeline on valid ``ratings`` and return a one-row summary.

    The model with the lowest validation error (the first on ties) is selected without refitting. An
    interrupted run resumes from its checkpoint. A directory with a completed run or unrelated files is
    rejected unless ``overwrite`` is set. ``inputs`` is an optional precomputed ``compute_training_stats`` result.
    """
    spark = ratings.sparkSession
    if not grid:
        raise ValueError("the grid is empty")
    require_unfinished_output(spark, output, OUTPUTS, overwrite)
    train, validation = (
        ratings.filter(in_split(name, split)) for name in ("train", "validation")
    )
    inputs = inputs or compute_training_stats(ratings, split)
    checkpoint = GridSearchCheckpoint(
        spark, f"{output}/cells", f"{inputs['checksum']} {split}"
    )

    if pending := [
        params for params in dict.fromkeys(grid) if params not in checkpoint.errors
    ]:
        for batch_params, models in als.train_in_waves(train, pending):
            means = [inputs["train_mean"]] * len(batch_params)
            checkpoint.add(
                batch_params,
                models,
                tuning.compute_held_out_errors(models, validation, means),
            )

    errors = [checkpoint.errors[params] for params in grid]
    Table(spark, f"{output}/grid").replace(
        tuning.build_grid_report(spark, grid, errors)
    )
    best_index = tuning.find_best_index(errors)
    if best_index is None:
        raise NoUsableModelError(
            "no validation rating has both its user and its item in the train split"
        )

    save_model(checkpoint.model(grid[best_index]), f"{output}/model", overwrite=True)
    best_model = load_model(spark, f"{output}/model")
    export_item_vectors(best_model.items, f"{output}/item_vectors", overwrite=True)
    summary = {
        **grid[best_index].as_row(),
        **tuning.compute_test_errors(best_model, ratings, inputs["train_mean"], split),
        "validation_rmse": errors[best_index]["rmse"],
        "n_users": inputs["n_train_users"],
        "n_items": inputs["n_train_items"],
    }
    schema = (
        f"{tuning.PARAMS_SCHEMA}, validation_rmse DOUBLE, test_rmse DOUBLE, n_users BIGINT, n_items BIGINT, "
        "n_scored BIGINT, baseline_rmse DOUBLE"
    )
    return (
        Table(spark, f"{output}/summary")
        .replace(create_local_dataframe(spark, [summary], schema))
        .read()
    )


def tune_on_sample(
    ratings: DataFrame,
    output: str,
    grid: Sequence[AlsParams] = tuning.DEFAULT_GRID,
    downsample_factor: int = 10,
    overwrite: bool = False,
    split: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Tune on all ratings of one in ``downsample_factor`` users, then refit the best model on the full train split.

    Regularization is weighted by rating counts, so the best lambda is largely independent of dataset size.
    Writes ``grid``, ``model`` and ``summary`` under ``output``, and returns the summary.
    """
    spark = ratings.sparkSession
    require_unfinished_output(spark, output, OUTPUTS, overwrite)
    users = materialize(sample_users(ratings, downsample_factor, als.SEED))
    errors = tuning.compute_validation_errors(
        materialize(filter_by_keys(ratings, users, "user_id")), grid, split
    )
    Table(spark, f"{output}/grid").replace(
        tuning.build_grid_report(spark, grid, errors)
    )

    best_params = grid[tuning.find_best_index(errors) or 0]
    train = ratings.filter(in_split("train", split))
    model = als.train(train, best_params)
    save_model(model, f"{output}/model", overwrite=True)
    summary = {
        "n_sample_users": users.count(),
        **best_params.as_row(),
        **tuning.compute_test_errors(
            model, ratings, tuning.compute_mean_rating(train), split
        ),
    }
    schema = f"n_sample_users BIGINT, {tuning.PARAMS_SCHEMA}, n_scored BIGINT, test_rmse DOUBLE, baseline_rmse DOUBLE"
    return (
        Table(spark, f"{output}/summary")
        .replace(create_local_dataframe(spark, [summary], schema))
        .read()
    )


def require_unfinished_output(
    spark: SparkSession, output: str, output_names: Sequence[str], overwrite: bool
) -> None:
    """Reject unrelated files or a completed run (its last output exists) in ``output``, unless overwriting."""
    has_unexpected_files = not set(files.list_children(spark, output)) <= set(
        output_names
    )
    if has_unexpected_files or Table(spark, f"{output}/{output_names[-1]}").exists():
        files.require_unused_path(spark, output, overwrite)


class GridSearchCheckpoint:
    """Checkpoint of trained and validated grid search models, with one table version per training batch.

    Models trained on ratings with a different ``checksum`` are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, checksum: str):
        self._table = Table(spark, path, partition_by=["side"])
        self._checksum = checksum
        self._places: dict[AlsParams, tuple[int, int]] = {}
        self.errors: dict[AlsParams, dict] = {}
        for version in range(1, self._table.version() + 1):
            self._note(version)

    def add(
        self, cells: Sequence[AlsParams], models: ModelSet, errors: Sequence[dict]
    ) -> None:
        trials = [
            {"params": vars(params), "errors": error}
            for params, error in zip(cells, errors)
        ]
        self._table.replace(
            union_users_and_items(models.users, models.items),
            checksum=self._checksum,
            cells=trials,
        )
        self._note(self._table.version())

    def model(self, params: AlsParams) -> FactorModel:
        version, index = self._places[params]
        vectors = self._table.read(version).select(
            "side", "id", F.col("vectors")[index].alias("features")
        )
        return FactorModel.from_sides(vectors, params.rank)

    def _note(self, version: int) -> None:
        properties = self._table.properties(version)
        if properties["checksum"] == self._checksum:
            for index, trial in enumerate(properties["cells"]):
                params = AlsParams(**trial["params"])
                self._places[params], self.errors[params] = (version, index), trial[
                    "errors"
                ]
