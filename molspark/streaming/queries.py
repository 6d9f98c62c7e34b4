"""The streaming jobs over a registry folder: each follows a table until it has read all that is there."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from molspark.functions.store import shared_folder
from molspark.streaming import jobs
