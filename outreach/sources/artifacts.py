"""Read stored features, labels, predictions and metrics, including externally produced ones."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from outreach.operators.feature_catalog import FEATURES
from outreach.sources.csv_files import infer_types, read_csv_by_name, read_header
from outreach.sources.storage import exists, first_data_file
from outreach.vocabulary import CHANNELS, column_key

_TEXT_COLUMNS = (
    "split_name",
    "customer_id",
    "channel",
    "label_channel",
    "label_source",
    *(f"rank_{rank}" for rank in range(1, len(CHANNELS) + 1)),
)
_SCORES = (
    f"{prefix}_{column_key(channel)}"
    for prefix in ("score", "prob")
    for channel in CHANNELS
)
_COLUMN_TYPES = {
    **{feature.name: feature.dtype for feature in FEATURES},
    **dict.fromkeys(_TEXT_COLUMNS, "string"),
    **dict.fromkeys(("label_score", "confidence", "margin", *_SCORES), "double"),
    "low_confidence": "boolean",
    "n_interactions": "bigint",
}
_INFERRED_TYPES = {
    **dict.fromkeys(("int", "bigint"), "bigint"),
    **dict.fromkeys(("double", "decimal"), "double"),
    "boolean": "boolean",
}


def read_artifact(
    spark: SparkSession, path: str, inputs: Collection[str] = ()
) -> DataFrame:
    """Read a stored artifact from Parquet or CSV.

    For CSV, known columns use their declared types and others are inferred as numeric, boolean or
    string. A count column containing decimals, NaN or infinities is read as a double. Schema
    inference requires a full scan. When reading for scoring, pass the model's input columns as
    `inputs`: their counts are then always read as doubles, and the scan is needed only if an input
    column has no declared type.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"No stored table at {path}")
    if (first_data_file(spark, path) or "").endswith(".parquet"):
        return spark.read.parquet(path)
    types = _COLUMN_TYPES | {
        n: "double" for n in inputs if _COLUMN_TYPES.get(n) == "bigint"
    }
    used_columns = (
        name for name in read_header(spark, path) if not inputs or name in inputs
    )
    columns_to_infer = [
        name for name in used_columns if types.get(name) in (None, "bigint")
    ]
    for name, inferred_type in (
        infer_types(spark, path).items() if columns_to_infer else ()
    ):
        if name in columns_to_infer and (
            dtype := _INFERRED_TYPES.get(inferred_type.partition("(")[0])
        ):
            types[name] = dtype
    return read_csv_by_name(spark, path, types)
