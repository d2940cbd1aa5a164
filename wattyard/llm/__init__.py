"""Operators that prepare a text corpus for training language models.

``extraction``      main text extraction from web pages, using per-host voting on DOM paths
``language``        hierarchical language identification: family first, then language
``rules``           rule-based quality checks, with a verdict per host
``quality``         quality scoring with a kernel classifier
``toxicity``        toxicity scoring by nearest-neighbour search over labelled examples
``language_model``  n-gram probabilities with deleted interpolation
``exact_dedup``     exact deduplication using content-defined chunking
``jaccard``         near-duplicate detection using a join on parity sketches
``substring_dedup`` detection of passages repeated from earlier documents, using sharded FM-indexes
``periodic_runs``   detection of periodic repeats within a text, using block convolution
``mixing``          source mixing to target weights, using fair queueing
``packing``         best-fit packing of token sequences, with certified bin counts
``alignment``       alignment of two tokenizers' output into groups that cover the same bytes
``queries``         entry points that apply each operator to a folder of tables

Operators read only the columns they name, so extra input columns never cause name collisions. A *word* is a run of
characters other than ASCII whitespace, and null text is treated as empty. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
