"""De-identification of tables and streams on Apache Spark."""

import sys

from pyspark import cloudpickle

from veilframe.errors import (
    JobError,
    LeftoversError,
    SettingsError,
    StorageError,
    TransformerError,
    VeilframeError,
    ViewExistsError,
)
from veilframe.keys import Key, keyring, read_keyring
from veilframe.operators.batches import OutsideTemplate, transform_batches
from veilframe.operators.compare import compare_tables, table_diff
from veilframe.operators.deidentify import deidentify
from veilframe.plans import rules
from veilframe.plans.batch_release import run_release
from veilframe.plans.stage import run_stage
from veilframe.plans.template import Template
from veilframe.session import build_session

# Serialize the few helpers that run in Python workers with their tasks, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "JobError",
    "Key",
    "LeftoversError",
    "OutsideTemplate",
    "SettingsError",
    "StorageError",
    "Template",
    "TransformerError",
    "VeilframeError",
    "ViewExistsError",
    "build_session",
    "compare_tables",
    "deidentify",
    "keyring",
    "read_keyring",
    "rules",
    "run_release",
    "run_stage",
    "table_diff",
    "transform_batches",
]
