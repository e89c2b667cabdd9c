"""Predict the marketing channel each customer will engage with next, and plan spend around it."""

import sys

from pyspark import cloudpickle

from outreach.periods import HOLDOUT, TRAIN, DateWindow, Split
from outreach.session import build_session
from outreach.sources.storage import scratch_scope
from outreach.sources.tables import RawTables
from outreach.vocabulary import CHANNELS

__all__ = [
    "CHANNELS",
    "HOLDOUT",
    "TRAIN",
    "DateWindow",
    "RawTables",
    "Split",
    "build_session",
    "scratch_scope",
]

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
