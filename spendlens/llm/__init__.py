"""Text operators for preparing training corpora: filtering, deduplication, tokenising, archives."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
