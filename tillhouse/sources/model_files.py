"""Read semantic models from YAML files, one per mart. Requires PyYAML.

Each file has a ``name``, a ``tableReference``, a ``description``, a ``grain``, and ``columns`` that each have a
``name``, a ``type`` and a ``description``. The grain is either a list of columns or free text that mentions them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import to_ddl
from tillhouse.session import create_local_dataframe
from tillhouse.sources.dataset import MODEL_COLUMNS

try:
    import yaml
except ImportError:
    yaml = None


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read semantic models from a file or folder. These are small config files, so they are parsed on the driver."""
    if yaml is None:
        raise ImportError("install PyYAML to read semantic models from files")
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.{yaml,yml}"
    ).collect()
    return create_local_dataframe(
        spark,
        [_model(yaml.safe_load(file.value)) for file in files],
        to_ddl(MODEL_COLUMNS),
    )


def _model(document: dict) -> tuple:
    columns = [
        (column["name"], column.get("type"), column.get("description"))
        for column in document["columns"]
    ]
    grain = document.get("grain") or []
    if isinstance(grain, str):
        grain = [name for name, _, _ in columns if name in re.findall(r"\w+", grain)]
    return (
        document["name"],
        document["tableReference"],
        document.get("description"),
        grain,
        columns,
    )
