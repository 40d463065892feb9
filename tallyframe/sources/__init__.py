"""Reading the raw tables and publishing, storing and exporting the models."""

from tallyframe.sources.sinks import export_csv, publish_table, publish_view, read_csv_text
from tallyframe.sources.storage import job_folder, shared_root
from tallyframe.sources.tables import (
    load_question_metadata,
    load_responses_csv,
    read_table,
    scan_responses,
)

__all__ = [
    "export_csv",
    "job_folder",
    "load_question_metadata",
    "load_responses_csv",
    "publish_table",
    "publish_view",
    "read_csv_text",
    "read_table",
    "scan_responses",
    "shared_root",
]
