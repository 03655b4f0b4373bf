"""Observed metrics, such as counts and means, collected during a job to avoid an extra pass."""

import logging
from threading import Thread
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

METRICS_TIMEOUT_SECONDS = 10


class MetricsObserver:
    """Collect metrics with a Spark ``Observation``. Build a query on ``rows``, run an action, then call ``result()``.

    The result contains ``n_rows`` and every aggregate passed as a keyword argument.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        named_aggs = {"n_rows": F.count("*"), **aggregates}
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in named_aggs.items()
        ]
        self._source = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def result(self) -> dict[str, Any]:
        """Return the observed metrics.

        Falls back to a separate aggregation only if Spark pruned the observed rows from the plan, or if an
        overloaded listener bus dropped the metrics event.
        """
        metrics: dict[str, Any] = {}

        def wait_for_metrics() -> None:
            try:
                metrics.update(self._observation.get)
            except Py4JJavaError:
                log.debug("Spark has no report on the watched rows", exc_info=True)

        thread = Thread(target=wait_for_metrics, daemon=True)
        thread.start()
        thread.join(METRICS_TIMEOUT_SECONDS)
        if not metrics:
            log.info("No figures came with the job, so they take a pass of their own")
        return metrics or self._source.agg(*self._aggregates).first().asDict()
