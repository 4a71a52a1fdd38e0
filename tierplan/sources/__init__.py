"""Reading the release and provider tables, validating them, and writing outputs."""

from tierplan.sources.extract import scan_raw_extract
from tierplan.sources.outputs import PublishedRun, RunWriter, latest_run, publish, read_published
from tierplan.sources.providers import (
    InputValidationError,
    require_valid,
    scan_providers,
    validation_report,
)
from tierplan.sources.tables import ProjectTables
from tierplan.sources.storage import ensure_checkpoint_dir, new_run_folder, output_folder

__all__ = [
    "InputValidationError",
    "ProjectTables",
    "PublishedRun",
    "RunWriter",
    "ensure_checkpoint_dir",
    "latest_run",
    "new_run_folder",
    "output_folder",
    "publish",
    "read_published",
    "require_valid",
    "scan_providers",
    "scan_raw_extract",
    "validation_report",
]
