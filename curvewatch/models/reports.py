"""Store fitted models together with their evaluation metrics."""

import logging
import uuid

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curvewatch.sources.stored import TransactionalTable

_LOG = logging.getLogger(__name__)


def store_model(model: MLWritable | None, metrics: DataFrame, path: str) -> None:
    """Save a model under ``path`` and overwrite the JSON table ``path/report`` with one row of ``metrics``.

    Each model is written to a new directory, recorded in the report's ``model_path``, so a failed run cannot
    corrupt the model in use. That column is null if ``model`` is None, such as when there was no training data.
    """
    model_path = None
    if model is not None:
        model_path = f"{path}/model-{uuid.uuid4().hex}"
        model.save(model_path)
    report = TransactionalTable(metrics.sparkSession, f"{path}/report", "json")
    report.replace(metrics.withColumn("model_path", lit(model_path).cast("string")))
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info("%s: %s", path, report.read().first().asDict())
