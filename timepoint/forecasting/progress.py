"""Checkpointing for resumable iterative training."""

import hashlib
import json
import logging
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.sources.folders import Folder

logger = logging.getLogger(__name__)

_STATE_FILE = "state.json"


class TrainingRun:
    """Manages the checkpoints of one training run under ``output``.

    A run is identified by a fingerprint of its examples, settings and initial state. Rerunning with
    the same inputs resumes from the latest checkpoint; different inputs start a new run.
    """

    def __init__(
        self, examples: DataFrame, output: str, settings: Any, start: np.ndarray
    ):
        row_hash = F.xxhash64(*examples.columns).cast("decimal(20)")
        self.examples, checksum = examples.agg(F.count("*"), F.sum(row_hash)).first()
        run_key = (
            json.dumps([self.examples, str(checksum), settings]).encode()
            + start.tobytes()
        )
        self._folder = Folder(
            examples.sparkSession,
            f"{output}/run-{hashlib.sha256(run_key).hexdigest()[:16]}",
        )
        self._start = start

    def complete(
        self, passes: int, update_fn: Callable[[np.ndarray, int], np.ndarray]
    ) -> np.ndarray:
        """Call ``update_fn(state, completed_passes)`` for each remaining pass, checkpointing after each."""
        if self.examples == 0:
            return self._start
        checkpoints = {
            pass_num: self._folder.child(f"checkpoint-{pass_num:09d}")
            for pass_num in range(1, passes + 1)
        }
        completed_passes = max(
            (
                pass_num
                for pass_num, folder in checkpoints.items()
                if folder.is_complete()
            ),
            default=0,
        )
        state = (
            np.array(checkpoints[completed_passes].read_json(_STATE_FILE))
            if completed_passes
            else self._start
        )
        for pass_num in range(completed_passes + 1, passes + 1):
            state = update_fn(state, pass_num - 1)
            checkpoints[pass_num].write_json(_STATE_FILE, state.tolist())
            checkpoints[pass_num].mark_complete()
            logger.info(
                "Saved checkpoint %d of %d in %s", pass_num, passes, self._folder.path
            )
        return state
