"""Model training: fit on 80% of the rows, save the model, and evaluate it on the remaining 20%.

Each model is written to `models/<name>` in the output folder, which holds the `model`, its test set `metrics`,
and a JSON status file with a `trained` flag and the `reason` for any failure.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stintwise.ml.evaluation import error_metrics
from stintwise.ml.models import LapModel, ModelSpec, examples, fit
from stintwise.runtime import checkpoint, repartition_small_scan
from stintwise.sources import files
from stintwise.sources.output import Output
from stintwise.validation import InputError

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedModel:
    model: LapModel
    examples: DataFrame
    reports: Output

    @property
    def path(self) -> str:
        """The path of the saved model, for use with `LapModel.load`."""
        return self.reports.path("model")

    def training_rows(self) -> DataFrame:
        """Return the labelled training set."""
        return repartition_small_scan(self.examples).filter("NOT is_test")

    def held_out(self) -> DataFrame:
        """Return the labelled held-out test set."""
        return self.examples.filter("is_test")

    def predictions(self) -> DataFrame:
        """Return all labelled rows with their `is_test` flag and predictions."""
        return self.model.transform(repartition_small_scan(self.examples))


def train(spec: ModelSpec, rows: DataFrame, output: Output) -> TrainedModel:
    """Fit, save and evaluate a model, overwriting any previously saved one.

    If no model can be fitted on `rows`, replace the previous model with a failure status and raise `InputError`.
    """
    try:
        labelled = checkpoint(examples(spec, rows))
        model = fit(spec, labelled.filter("NOT is_test"))
    except InputError as error:
        _replace_folder(spec, output, str(error))
        raise
    trained = TrainedModel(model, labelled, _replace_folder(spec, output))
    model.save(trained.path)
    metrics = trained.reports.table(
        "metrics", error_metrics(model.transform(trained.held_out()), spec.label)
    )
    _log.info("%s on held-out rows: %s", spec.name, metrics.first().asDict())
    return trained


def find_saved_model(spec: ModelSpec, output: Output) -> str | None:
    """Return the path of the model saved in `output`, or None if no run completed and wrote its metrics."""
    folder = output.path(f"models/{spec.name}")
    return (
        f"{folder}/model"
        if files.exists(output.spark, f"{folder}/metrics/part-*")
        else None
    )


def _replace_folder(
    spec: ModelSpec, output: Output, error: str | None = None
) -> Output:
    status = output.spark.range(1, numPartitions=1).select(
        lit(error is None), lit(error).cast("string")
    )
    folder = output.claim(f"models/{spec.name}")
    status.toDF("trained", "reason").write.json(folder, "overwrite")
    return Output(output.spark, folder)
