"""Run pipeline stages with durable checkpoints so that an interrupted run can resume."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame

from clickloom import __version__
from clickloom.distributed.files import FileSystem, ScratchFolder
from clickloom.distributed.scratch import short_lived_scratch

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_COMPLETION_MARKER = "_FINISHED"
_log = logging.getLogger(__name__)


def run_stages(
    df: DataFrame, stages: Sequence[Stage], output_dir: str, fingerprint: Mapping
) -> DataFrame:
    """Run the named `stages` in order, checkpointing each result as Parquet under `output_dir` for the next to read.

    A checkpoint's name is derived from the stage names so far and `fingerprint`, which must change whenever the input
    does. The run resumes after the last stage with a matching, completed checkpoint. Each checkpoint written by this
    run is deleted once the next completes, so at most two are on disk. The final checkpoint and any output from other
    runs are retained.
    """
    spark = df.sparkSession
    output_dir = output_dir.rstrip("/")
    fs = FileSystem(spark, output_dir)
    names = [name for name, _ in stages]
    labels = [
        f"{end}-{names[end - 1]}-{_digest(fingerprint, names[:end])}"
        for end in range(1, len(stages) + 1)
    ]

    n_completed = 0
    for stage_number, label in reversed(list(enumerate(labels, start=1))):
        if markers := fs.glob(f"{output_dir}/{label}-*/*/{_COMPLETION_MARKER}"):
            _log.info("reusing %s", label)
            df = spark.read.parquet(markers[0].removesuffix(_COMPLETION_MARKER))
            n_completed = stage_number
            break

    previous_folder = None
    for label, (_, stage) in zip(labels[n_completed:], stages[n_completed:]):
        folder = ScratchFolder(spark, output_dir, label)
        path = folder.new_path()
        with short_lived_scratch(spark):
            stage(df).write.parquet(path)
        folder.keep()
        fs.publish(f"{path}/{_COMPLETION_MARKER}", json.dumps(fingerprint).encode())
        if previous_folder:
            previous_folder.discard()
        df = spark.read.parquet(path)
        previous_folder = folder
    return df


def _digest(fingerprint: Mapping, stage_names: Sequence[str]) -> str:
    return sha256(
        json.dumps([__version__, fingerprint, stage_names], sort_keys=True).encode()
    ).hexdigest()[:16]
