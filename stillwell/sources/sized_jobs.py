"""Task sizing for jobs, based on the size of their input tables."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stillwell.sizing import sized_for
from stillwell.sources import folders
from stillwell.sources.tables import table_path

Job = Callable[..., DataFrame]
# Readings in a JSON batch share its key and arrival time, so they take less space on disk than points do.
_SIZE_MULTIPLIERS = {"json_batches": 2}


def with_input_sizing(*tables: str) -> Callable[[Job], Job]:
    """Decorate a `job(spark, data_dir, ...)` to run in a `sized_for` context based on its input `tables`.

    The job must execute its shuffles before it returns.
    """
    multipliers = {name: _SIZE_MULTIPLIERS.get(name, 1) for name in tables}

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            path_multipliers = {
                table_path(data_dir, name): multiplier
                for name, multiplier in multipliers.items()
            }
            input_bytes = sum(
                folders.size(spark, path) * path_multipliers[path]
                for path in path_multipliers
                if folders.exists(spark, path)
            )
            with sized_for(spark, input_bytes, max(multipliers.values())):
                return job(spark, data_dir, *args, **kwargs)

        return wrapper

    return decorator
