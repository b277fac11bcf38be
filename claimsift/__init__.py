"""Weak labelling, baseline classification and review triage of patent claims on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
