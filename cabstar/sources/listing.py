"""Recursive file listing of the lake, for storage without a native inventory report."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.times import instant_as_utc
from cabstar.operators.joins import union_all
from cabstar.schemas import STORED_OBJECTS
from cabstar.session import materialize, create_small_dataframe
from cabstar.sources.storage import StoragePath

_LISTING_BATCH_SIZE = 100_000


def list_objects(root: StoragePath) -> DataFrame:
    """List the relative ``object_path``, ``size_bytes`` and ``created_at`` of each file in `root`.

    Spark's readers skip empty files and names that start with ``_`` or ``.``, so this lists the
    file system directly, in bounded batches. No file is opened.
    """
    schema = {**STORED_OBJECTS, "created_at": "bigint"}
    files = root.all_files()
    batch_dfs = [create_small_dataframe(root.spark, [], schema)]
    while batch := list(islice(files, _LISTING_BATCH_SIZE)):
        batch_dfs.append(materialize(create_small_dataframe(root.spark, batch, schema)))
    created_at = instant_as_utc(F.timestamp_millis("created_at"))
    return union_all(batch_dfs).withColumn("created_at", created_at)
