"""Model registry that stores trained models and their evaluation metrics in the warehouse."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from chalkline.sources.tables import create_single_row_df
from chalkline.sources.warehouse import Warehouse

MODEL_RUNS = "analytics.model_runs"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A test set metric for a model and for the best constant baseline. Both are None if the test set is empty."""

    metric: str
    value: float | None
    baseline: float | None


def is_held_out(key: Column) -> Column:
    """Return whether a hex digest falls in the test set. The split is deterministic and holds out 3/16 of keys."""
    return key < "3"


def make_column_transformer(expression: str, name: str) -> SQLTransformer:
    """Create a pipeline stage that adds a column, so that the transformation is saved with the model."""
    return SQLTransformer(statement=f"SELECT *, {expression} AS {name} FROM __THIS__")


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, evaluation: Evaluation
) -> None:
    """Save the model to a new folder, then register it in ``analytics.model_runs``. Earlier versions are retained."""
    location = warehouse.new_folder(f"models/{name}")
    model.save(location)
    entry = create_single_row_df(
        warehouse.spark,
        model=name,
        location=location,
        trained_at=current_timestamp(),
        metric=evaluation.metric,
        value=lit(evaluation.value).cast("double"),
        baseline=lit(evaluation.baseline).cast("double"),
    )
    warehouse.load(append={MODEL_RUNS: entry})
    _log.info("Saved %s to %s: %s", name, location, asdict(evaluation))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest successfully saved version of the named model."""
    if warehouse.has(MODEL_RUNS):
        (location,) = (
            warehouse.read(MODEL_RUNS)
            .filter(col("model") == name)
            .select(F.max("location"))
            .first()
        )
        if location:
            return PipelineModel.load(location)
    raise LookupError(f"No model named {name} has been trained in {warehouse.root}.")
