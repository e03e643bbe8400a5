"""Text-file queries over a folder of Parquet tables.

The jobs read and write text files, so each query restores its archived lines to files in scratch space, runs
the job on them, and returns the job's output.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyway.plans.files import jobs, lines
from tallyway.sources.storage import checkpointed, create_scratch_folder
from tallyway.sources.tables import read_table

# Maps each output column to its key in a camera's status record.
STATUS_KEYS = {
    "monitor_id": "monitorId",
    "camera_id": "cameraId",
    "status": "status",
    "firmware": "firmware",
}


def _output_folder(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'output')}/lines"


def unpack_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse packed camera status records into columns and repack them with the status set to ``checked``."""
    records = (
        read_table(spark, data_dir, "text_lines")
        .filter("folder = 'packed'")
        .drop("folder")
    )
    return lines.unpack_records(records, STATUS_KEYS, {"status": "checked"})
