"""Tables that are replaced as a whole while others read them.

Each version is written to a folder of its own. It counts once a small file names that
folder, which is put in place in one step after all rows are stored. So readers get the
old or the new version, whole, and a write that fails leaves the old one. Folders of
earlier versions stay as they are and can be read by number.

One job at a time may publish to a location.
"""

from __future__ import annotations

import json
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _published(location: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(location)
    return store, f"{path.rstrip('/')}/published"


def versions(location: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    store, folder = _published(location)
    files = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return sorted(int(f.base_name) for f in files if f.base_name.isdigit())


def publish(table: DataFrame, location: str) -> int:
    """Store the rows as the next version and make it the current one; returns its number."""
    number = max(versions(location), default=0) + 1
    folder = f"rows/{number}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(f"{location.rstrip('/')}/{folder}")
    store, published = _published(location)
    store.create_dir(published)
    draft = f"{published}/{uuid.uuid4().hex}.draft"
    with store.open_output_stream(draft) as out:
        out.write(json.dumps({"folder": folder, "schema": table.schema.jsonValue()}).encode())
    store.move(draft, f"{published}/{number}")
    return number


def read_version(spark: SparkSession, location: str, number: int | None = None) -> DataFrame:
    """The rows of one version, by default the current one."""
    number = max(versions(location)) if number is None else number
    store, published = _published(location)
    with store.open_input_stream(f"{published}/{number}") as file:
        version = json.loads(file.read())
    return spark.read.schema(StructType.fromJson(version["schema"])).parquet(f"{location.rstrip('/')}/{version['folder']}")
