"""Versioned model registry.

Each save writes a new numbered version, which atomically becomes current once it is complete. Readers therefore
never combine one version's embedding with another's classifier, and files in use by a running stream stay intact.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickmood.ml.embedding import Embedding
from tickmood.ml.model import DirectionModel
from tickmood.sources import files
from tickmood.sources.archive import Archive

logger = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"
_COMPLETE = "_complete"
_EMBEDDINGS = "embeddings"


def save_model(model: DirectionModel, location: str) -> int:
    """Save ``model`` as the current model at ``location`` and return its version."""
    vectors = model.embedding.vectors
    return _add_version(
        location,
        word_vectors=vectors,
        model_weights=model.classifier.as_table(vectors.sparkSession),
    )


def save_embedding(embedding: Embedding, location: str) -> int:
    """Save word vectors without a classifier. They are versioned separately from full models."""
    return _add_version(f"{location}/{_EMBEDDINGS}", word_vectors=embedding.vectors)


def load_word_vectors(spark: SparkSession, location: str) -> DataFrame | None:
    """Load the latest vectors written to ``location`` by ``save_embedding``, or return None if there are none."""
    embeddings_path = f"{location}/{_EMBEDDINGS}"
    version = get_current_version(spark, embeddings_path)
    return (
        None
        if version is None
        else Archive(spark, _folder(embeddings_path, version)).word_vectors()
    )


def _add_version(
    location: str, word_vectors: DataFrame, model_weights: DataFrame | None = None
) -> int:
    spark = word_vectors.sparkSession
    version = max(files.numbers(spark, location, _VERSION_PREFIX), default=0) + 1
    version_path = _folder(location, version)
    word_vectors.write.parquet(f"{version_path}/word_vectors.parquet")
    if model_weights is not None:
        model_weights.write.parquet(f"{version_path}/model_weights.parquet")
    files.write_text(spark, f"{version_path}/{_COMPLETE}", "")
    logger.info("saved version %d at %s", version, location)
    return version


def get_current_version(spark: SparkSession, location: str) -> int | None:
    """Return the latest version that has a completion marker, or None if there is none."""
    versions_desc = reversed(files.numbers(spark, location, _VERSION_PREFIX))
    return next(
        (
            v
            for v in versions_desc
            if files.exists(spark, f"{_folder(location, v)}/{_COMPLETE}")
        ),
        None,
    )


def read_model(archive: Archive, version: int | None = None) -> DirectionModel:
    """Build a model from the word vector and model weight tables in ``archive``."""
    return DirectionModel.from_tables(
        archive.word_vectors(), archive.model_weights(), version
    )


def load_model(spark: SparkSession, location: str) -> DirectionModel | None:
    """Load the current model at ``location``, or return None if none was saved. Raises if the model is corrupt."""
    version = get_current_version(spark, location)
    return (
        None
        if version is None
        else read_model(Archive(spark, _folder(location, version)), version)
    )


class ModelSource:
    """A callable that returns the model for scoring a stream, or None if no model is available.

    The model is loaded once, on construction. With ``follow``, each call also loads any newly saved version. Load
    failures are logged and skipped, because storing posts takes priority over scoring them.
    """

    def __init__(self, spark: SparkSession, location: str | None, follow: bool = False):
        self._spark = spark
        self._location = location
        self._follow = follow
        self._last_tried: int | None = None
        self._model: DirectionModel | None = None
        self._load_if_new()
        if self._model is None:
            logger.warning("no model found at %s; posts are stored unscored", location)

    def __call__(self) -> DirectionModel | None:
        if self._follow:
            self._load_if_new()
        return self._model

    def _load_if_new(self) -> None:
        if self._location is None:
            return
        try:
            version = get_current_version(self._spark, self._location)
            if version not in (None, self._last_tried):
                self._last_tried = version
                self._model = load_model(self._spark, self._location)
                logger.info(
                    "loaded model version %d from %s",
                    self._model.version,
                    self._location,
                )
        except (Py4JJavaError, PySparkException, ValueError) as error:
            logger.warning("cannot load the model at %s: %s", self._location, error)


def _folder(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/{_VERSION_PREFIX}{version:06d}"
