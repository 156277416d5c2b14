"""A log of finished steps, with which a job over several tables resumes where it stopped.

Each step is one change that can be run again: it replaces a table as a whole,
or does nothing the second time. A step is logged after it is done, so a job
that stops is started again with the same calls: finished steps are passed
over, and the one that was under way runs once more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import types as T

from entitywatch.plans.storage import TableStore

RUN_LOG = "_Run_Log"
LOG_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("finished_at", T.TimestampType())])


class RunLog:
    """The finished steps of the jobs that write to one store."""

    def __init__(self, store: TableStore):
        self.store = store
        self.finished = {row["step"] for row in store.read_or_empty(RUN_LOG, LOG_SCHEMA).collect()}

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless the step of this name has finished before."""
        if name in self.finished:
            return
        action()
        row = (name, dt.datetime.now(dt.timezone.utc))
        self.store.append(RUN_LOG, self.store.spark.createDataFrame([row], LOG_SCHEMA))
        self.finished.add(name)
