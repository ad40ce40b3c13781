"""Text cleaning as an MLlib pipeline stage."""

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tickmood.functions.text import stemmed_words


class TextCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Tokenizes text, removes stop words and stems. Supports batch and streaming, and can be saved in a ``Pipeline``."""

    def __init__(self, inputCol: str = "text", outputCol: str = "words"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), stemmed_words(self.getInputCol())
        )
