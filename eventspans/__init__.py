"""Convert event listing feeds into date spans, and maintain a store of events, venues and restaurant links."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
