"""Named connector jobs."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from marketmart.runtime import is_local_mode, materialize_as_parquet
from marketmart.schema import API_RESPONSES, RAW_ECON_DATA, STAR_TABLES
from marketmart.sources.exports import open_tables, create_working_copy

log = logging.getLogger(__name__)

URL_SETTING = "spark.marketmart.jdbc.url"
