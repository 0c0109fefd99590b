"""Longitudinal cohort analytics for immune cell counts, on Apache Spark."""

import sys

from pyspark import cloudpickle

from cohortlens.operators.cohorts import Cohort
from cohortlens.schema import PANEL
from cohortlens.session import get_session
from cohortlens.sources.tables import open_trial
from cohortlens.trial import TrialTables

__all__ = ["PANEL", "Cohort", "TrialTables", "get_session", "open_trial"]

# Pickle the few executor-side functions by value, so executors need numpy and pyarrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
