"""Prediction error metrics, usable in ``agg`` and over windows."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, sqrt


def error_metrics(
    error: Column, *names: str, over: WindowSpec | None = None
) -> list[Column]:
    """Return the requested error metrics: any of ``n``, ``bias``, ``mae``, ``mse`` and ``rmse``.

    Null errors are ignored. Errors are cast to double before squaring to avoid integer overflow.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    error = error.cast("double")
    mse = apply_window(avg(error * error))
    metrics = {
        "n": apply_window(count(error)),
        "bias": apply_window(avg(error)),
        "mae": apply_window(avg(F.abs(error))),
        "mse": mse,
        "rmse": sqrt(mse),
    }
    return [metrics[name].alias(name) for name in names]


def class_counts(label: Column, *classes: str) -> list[Column]:
    """Count the rows whose ``label`` matches each class, aliasing each count to the class name."""
    return [count_if(label == name).alias(name) for name in classes]
