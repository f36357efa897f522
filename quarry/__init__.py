"""quarry: Spark jobs for review ratings, word counts and protein sequences.

Everything is expressed as DataFrame transformations so that Catalyst plans
the work: readers in ``quarry.sources``, column expressions in
``quarry.functions``, table-level operators in ``quarry.operators``, whole
jobs in ``quarry.plans`` and incremental jobs in ``quarry.streaming``.
"""

__version__ = "0.1.0"
