"""Training for the logistic regression and random forest classifiers.

A fitted model is a single ``PipelineModel`` of assembler, scaler and classifier, so it can score
any payments with the engineered features. It depends on the data and settings, but not on cluster
size or input partitioning.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.cluster import run_concurrently, materialize, new_scratch_path
from txnrisk.ml.scaling import (
    add_feature_vector,
    assemble_features,
    fit_scaling,
    require_training_rows,
)
from txnrisk.operators.balancing import downsample_weighted
from txnrisk.operators.features import usable_rows
from txnrisk.operators.splits import is_test, random_split, split_distribution
from txnrisk.schema import LOGISTIC_REGRESSION, MODEL_FEATURES, RANDOM_FOREST
from txnrisk.settings import DEFAULT_TRAINING, TrainingSettings
from txnrisk.sources.files import HadoopFileSystem

# Declaring both classes saves the forest a pass over the labels and keeps its fraud probability
# defined when the training set has no fraud. Logistic regression uses labels without this metadata:
# with two classes declared but only legitimate rows present, it would predict fraud for every row.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Per-core budget of training rows, shared by all concurrent fits.
_TRAINING_ROWS_PER_CORE = 500_000

# Fits a model, given a fitted scaling model and usable rows with features and a class_weight.
Classifier = Callable[[PipelineModel, DataFrame], PipelineModel]


def logistic_regression(settings: TrainingSettings = DEFAULT_TRAINING) -> Classifier:
    """Build the class-weighted, L2-regularised baseline, which trains on the full training set."""
    estimator = LogisticRegression(
        labelCol="class_label",
        weightCol="class_weight",
        regParam=settings.l2_strength,
        maxIter=settings.max_iterations,
    )
    return lambda scaling_model, train_df: _fit(estimator, scaling_model, train_df)


def random_forest(settings: TrainingSettings = DEFAULT_TRAINING) -> Classifier:
    """Build the class-weighted random forest, which trains on up to about ``max_training_rows``.

    Caching node ids between levels yields the same trees in about half the time of traversing
    from the root. The cache is checkpointed to truncate its lineage only in very deep forests.
    """
    estimator = RandomForestClassifier(
        weightCol="class_weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        cacheNodeIds=True,
        checkpointInterval=16,
    )
    return lambda scaling_model, train_df: _fit(
        estimator, scaling_model, _prepare_forest_input(train_df, settings)
    )


def build_classifiers(
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> dict[str, Classifier]:
    """Return the logistic regression and random forest classifiers, keyed by model name."""
    return {
        LOGISTIC_REGRESSION: logistic_regression(settings),
        RANDOM_FOREST: random_forest(settings),
    }


def _prepare_forest_input(train_df: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Downsample the training set, then partition and sort by row hash for reproducibility.

    Bootstrap sampling is seeded by partition and row position, so both affect the trees. Weights
    are rounded to single precision so that sums are exact in any order and ties break consistently.
    """
    sampled_df = downsample_weighted(
        train_df, settings.max_training_rows, settings.seed
    )
    weight = F.col("class_weight").cast("float").cast("double").alias("class_weight")
    row_hash = F.xxhash64(*MODEL_FEATURES, "class_label")
    features_df = sampled_df.select(*MODEL_FEATURES, "class_label", weight)
    partitioned_df = features_df.repartition(
        settings.forest_tasks, row_hash
    ).sortWithinPartitions(row_hash)
    return materialize(assemble_features(partitioned_df).drop(*MODEL_FEATURES))


def _fit(
    estimator: Estimator, scaling_model: PipelineModel, train_df: DataFrame
) -> PipelineModel:
    require_training_rows(train_df)
    label = (
        F.col("class_label")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    features_df = add_feature_vector(train_df, scaling_model)
    model = estimator.fit(
        features_df.select("features", label, "class_label", "class_weight")
    )
    return PipelineModel(
        [*scaling_model.stages, _strip_training_summary(train_df.sparkSession, model)]
    )


def _strip_training_summary(spark: SparkSession, fitted_model: Model) -> Model:
    """Return a copy of the model without its training summary, which references the session.

    Spark would serialise both with every scoring task, which fails once the session has used an
    Observation. Copying drops a forest's summary; a regression must be saved and reloaded.
    """
    model = fitted_model.copy()
    if not model.hasSummary:
        return model
    scratch_path = new_scratch_path(spark)
    with HadoopFileSystem(spark, scratch_path).own_folder(scratch_path) as temp_dir:
        model.save(temp_dir)
        return type(model).load(temp_dir)


def fit_each(
    fit_fn: Callable[[Hashable], PipelineModel],
    model_names: Iterable[Hashable],
    train_df: DataFrame,
    row_count: int | None = None,
) -> dict[Hashable, PipelineModel]:
    """Fit one model per name, using ``train_df`` to estimate the size of each fit.

    Small fits run concurrently to keep the cores busy. Large fits run sequentially, because each
    saturates the cluster and holds its own copy of the data. Pass ``row_count`` to skip a scan.
    """
    spark = train_df.sparkSession
    row_budget = _TRAINING_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    row_count = train_df.count() if row_count is None else row_count
    return run_concurrently(
        spark, fit_fn, model_names, at_once=max(1, row_budget // max(1, row_count))
    )


def fit_models(
    classifiers: Mapping[Hashable, Classifier],
    scaling_model: PipelineModel,
    train_df: DataFrame,
    row_count: int | None = None,
) -> dict[Hashable, PipelineModel]:
    """Fit several classifiers on the same training set."""
    return fit_each(
        lambda name: classifiers[name](scaling_model, train_df),
        classifiers,
        train_df,
        row_count,
    )


def fit_on_all_rows(classifier: Classifier, silver_df: DataFrame) -> PipelineModel:
    """Fit the scaler and a classifier on all usable Silver rows, with no holdout set."""
    usable_df = usable_rows(silver_df)
    return classifier(fit_scaling(usable_df), usable_df)


@dataclass(frozen=True)
class Holdout:
    """A train/test split of usable rows, with row counts, class distribution and scaling model."""

    rows: DataFrame
    size: int
    scaling: PipelineModel
    test_size: int
    class_shares: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(~is_test())

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter(is_test())

    def fit(
        self, classifiers: Mapping[Hashable, Classifier]
    ) -> dict[Hashable, PipelineModel]:
        """Fit several classifiers on the training set."""
        return fit_models(
            classifiers, self.scaling, self.train, self.size - self.test_size
        )


def prepare_holdout(
    silver_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> Holdout:
    """Randomly split Silver, unless it already has a ``split`` column, and fit the scaler.

    Filtering for usable rows reads every column, so all counts are computed in a single scan.
    """
    usable_df = usable_rows(
        silver_df if "split" in silver_df.columns else random_split(silver_df, settings)
    )
    scaling_model = fit_scaling(
        usable_df.filter(~is_test()) if settings.scale_on_train_only else usable_df
    )
    distribution_df = materialize(split_distribution(usable_df))
    counts_df = distribution_df.agg(
        F.sum("row_count"), F.sum(F.when(is_test(), F.col("row_count")))
    )
    total_count, test_count = counts_df.first()
    return Holdout(usable_df, total_count, scaling_model, test_count, distribution_df)
