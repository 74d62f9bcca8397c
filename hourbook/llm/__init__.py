"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator first selects its
required columns to avoid name collisions, and returns empty output for empty input. ``queries``
applies the operators to a directory of tables. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
