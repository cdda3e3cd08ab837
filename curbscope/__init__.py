"""curbscope: Spark jobs for geolocated sidewalk accessibility reports.

The package cleans and profiles raw report exports, finds spatial hotspots
with exact distributed density clustering, summarises, scores, labels and
segments the areas they fall in, trains and evaluates a severity model,
estimates scores for areas without reports and builds map-ready layers.
Every step is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (vectorised batch
# functions) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
