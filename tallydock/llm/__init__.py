"""Operators that turn crawled pages and raw documents into training data for language models.

This subpackage is self-contained: it uses the library's runtime helpers, and nothing else in the library depends on it.
"""

from pyspark import cloudpickle

import tallydock

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tallydock)
