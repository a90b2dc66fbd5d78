"""featurelake: raw files to feature tables, splits, models, predictions and reports on Spark.

Functions defined in this package and run inside Spark tasks (pandas UDFs,
``mapInArrow`` steps) are pickled by value, so executors need not have the
package installed; shipping it with ``--py-files`` works as well.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
