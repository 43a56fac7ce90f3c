"""Predefined jobs that run on an archive. Each takes ``(spark, archive)`` and returns a DataFrame.

Jobs that write data also accept a ``folder``. It defaults to a new directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from thermoledger.plans import climate, live, messages, population, streams
