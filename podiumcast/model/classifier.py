"""The four-class podium model, built from MLlib's gradient-boosted trees.

MLlib's GBTClassifier only supports binary labels, so the model is a chain of binary stages: winner
vs. rest, then runner-up vs. rest, then third vs. rest. Each stage is fitted on the rows whose class
no earlier stage covers. Multiplying the conditional probabilities along the chain gives a valid
distribution, whose log loss is the sum of the stage losses.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import ceil, sqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.columns import CLASSES, PLAYER_KEY, PROBABILITY_COLUMNS
from podiumcast.model.settings import FULL_SETTINGS, BoostingSettings
from podiumcast.operators.labels import encode_class
from podiumcast.scratch import checkpoint
from podiumcast.session import run_concurrently

IDENTITY_CLASS_MAP = {mvp_class: mvp_class for mvp_class in CLASSES}
# MLlib does not accept nulls. A sentinel below every real value lets a tree split off missing values.
MISSING_SENTINEL = -1e30

_MAX_BINS = 64
_CHECKPOINT_INTERVALS = (4, 12)
_TASK_ROWS_PER_INTERVAL_ROUND = 30_000
# Each tree level is one pass over the data, so scheduling overhead would dominate on small partitions.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000


def partition_count(n_train: int) -> int:
    """Return the number of training partitions.

    MLlib samples within partitions, so the count depends only on the row count, not on the cluster.
    For every level of every tree, each partition shuffles a full set of histograms and reports to the
    driver regardless of its size, so partition size and count are scaled at the same rate.
    """
    return max(
        ceil(sqrt(n_train / _MIN_ROWS_PER_TASK)), ceil(n_train / _MAX_ROWS_PER_TASK)
    )


def checkpoint_interval(n_train: int) -> int:
    """Return the number of boosting rounds between prediction checkpoints. This does not affect the trees.

    A checkpoint writes a value for every row, while each round without one adds a tree to every
    serialized task. The interval therefore grows with the number of rows per task.
    """
    min_interval, max_interval = _CHECKPOINT_INTERVALS
    rows_per_task = n_train / partition_count(n_train)
    return min(
        max(round(rows_per_task / _TASK_ROWS_PER_INTERVAL_ROUND), min_interval),
        max_interval,
    )


def max_concurrent_fits(df: DataFrame, most: int = 4) -> int:
    """Return the number of models to fit concurrently, capped at ``most``.

    Each fit caches its own copies of the data, so run no more than are needed to saturate the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(ceil(cores / max(partition_count(df.count()), 1)), most)


def feature_values(features: Sequence[str]) -> Column:
    """Return the features as an ordered array of doubles, with ``MISSING_SENTINEL`` for null or non-finite values."""
    values = [
        f"if(abs({name}) < double('inf'), double({name}), {MISSING_SENTINEL})"
        for name in features
    ]
    return F.expr(f"array({', '.join(values)})")


def encode_rows(
    df: DataFrame, features: Sequence[str], class_map: Mapping[int, int]
) -> DataFrame:
    """Encode labelled rows for MLlib as a ``features`` vector and a class ``code``."""
    vector = array_to_vector(feature_values(features))
    return df.select(vector.alias("features"), encode_class(class_map).alias("code"))


def select_stage_rows(
    encoded: DataFrame, codes: Sequence[int], stage_idx: int
) -> DataFrame:
    """Filter to the classes not covered by earlier stages and add this stage's binary ``label``."""
    stage_df = encoded.filter(F.col("code").isin(list(codes[stage_idx:])))
    return stage_df.withColumn(
        "label", (F.col("code") == codes[stage_idx]).cast("double")
    )


def stage_path(model_path: str, stage_idx: int) -> str:
    return f"{model_path}/stage_{stage_idx}"


def _invert_class_map(class_map: Mapping[int, int]) -> dict[int, int]:
    return {code: mvp_class for mvp_class, code in class_map.items()}


@dataclass(frozen=True)
class PodiumModel:
    """A fitted model. ``codes`` are the class codes seen in training, best finish first."""

    features: list[str]
    class_map: dict[int, int]
    codes: list[int]
    settings: BoostingSettings
    n_train: int
    stages: list[GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        settings: BoostingSettings = FULL_SETTINGS,
        class_map: Mapping[int, int] | None = None,
    ) -> "PodiumModel":
        """Fit ``mvp_class`` on ``features``. Rows with null features are kept; an unmapped class raises an error."""
        spark, class_map = train_df.sparkSession, dict(class_map or IDENTITY_CLASS_MAP)
        n_train, *class_counts = train_df.agg(
            F.count("*"),
            *[F.count_if(F.col("mvp_class") == mvp_class) for mvp_class in class_map],
        ).first()
        if not n_train:
            raise ValueError(
                "The training set is empty: no earlier season has contenders."
            )
        if n_unmapped := n_train - sum(class_counts):
            raise ValueError(
                f"{n_unmapped} training rows have a class that the class map lacks."
            )
        seen_codes = {
            code for code, count in zip(class_map.values(), class_counts) if count
        }
        codes = sorted(seen_codes, key=_invert_class_map(class_map).get, reverse=True)

        # Deterministic partitioning and ordering make row subsampling reproducible.
        ordered = train_df.repartition(
            partition_count(n_train), *PLAYER_KEY
        ).sortWithinPartitions(*PLAYER_KEY)
        encoded = checkpoint(encode_rows(ordered, features, class_map))

        def fit_stage(stage_idx: int) -> GBTClassificationModel:
            estimator = GBTClassifier(
                maxIter=settings.rounds,
                maxDepth=settings.max_depth,
                stepSize=settings.learning_rate,
                subsamplingRate=settings.subsample,
                seed=settings.seed,
                maxBins=_MAX_BINS,
                checkpointInterval=checkpoint_interval(n_train),
            )
            return estimator.fit(select_stage_rows(encoded, codes, stage_idx))

        stages = run_concurrently(spark, fit_stage, range(len(codes) - 1))
        return cls(list(features), class_map, codes, settings, n_train, stages)

    @property
    def classes(self) -> list[int]:
        """The decoded class for each entry in ``codes``."""
        return [_invert_class_map(self.class_map)[code] for code in self.codes]

    def size_column(self) -> Column:
        return F.lit(self.n_train).cast("bigint").alias("n_train")

    def with_feature_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Columns are selected by name, so their order does not matter."""
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(
                f"The input lacks features of the model: {', '.join(missing)}."
            )
        return df.withColumn("features", array_to_vector(feature_values(self.features)))

    def predict_proba(self, df: DataFrame) -> DataFrame:
        """Add one probability column per class, with 0 for classes unseen in training. Labels are not required."""
        scored = self.with_feature_vector(df)
        remaining = F.lit(1.0)
        probs = []
        for stage_idx, stage in enumerate(self.stages):
            prob_col = f"_stage_{stage_idx}"
            output_params = {
                stage.probabilityCol: prob_col,
                stage.rawPredictionCol: "",
                stage.predictionCol: "",
            }
            scored = stage.transform(scored, output_params).withColumn(
                prob_col, vector_to_array(prob_col)[1]
            )
            probs.append(remaining * F.col(prob_col))
            remaining = remaining * (1 - F.col(prob_col))
        probs_by_class = dict(zip(self.classes, [*probs, remaining]))
        decoded = [
            probs_by_class.get(i, F.lit(0.0)).alias(name)
            for i, name in enumerate(PROBABILITY_COLUMNS)
        ]
        return scored.select(*df.columns, *decoded)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees with the ordered feature list, the class map and the settings."""
        # Clear the metadata first and write it last, so a partially saved model cannot be loaded.
        filesystem.write_json(spark, f"{path}/model.json", None)
        run_concurrently(
            spark,
            lambda stage_idx: self.stages[stage_idx]
            .write()
            .overwrite()
            .save(stage_path(path, stage_idx)),
            range(len(self.stages)),
        )
        metadata = {
            "features": self.features,
            "class_map": self.class_map,
            "codes": self.codes,
            "settings": asdict(self.settings),
            "n_train": self.n_train,
            "partitions": partition_count(self.n_train),
        }
        filesystem.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PodiumModel":
        metadata = filesystem.read_json(spark, f"{path}/model.json")
        if not metadata:
            raise FileNotFoundError(f"There is no complete model at {path}.")
        stages = run_concurrently(
            spark,
            lambda stage_idx: GBTClassificationModel.load(stage_path(path, stage_idx)),
            range(len(metadata["codes"]) - 1),
        )
        return cls(
            features=metadata["features"],
            class_map={int(name): code for name, code in metadata["class_map"].items()},
            codes=metadata["codes"],
            settings=BoostingSettings(**metadata["settings"]),
            n_train=metadata["n_train"],
            stages=stages,
        )
