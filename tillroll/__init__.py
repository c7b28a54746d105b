"""tillroll: retail profitability reports as Spark DataFrame jobs.

The package turns a retail star schema (order lines, shoppers, products,
stores, a calendar and daily currency rates) into revenue, margin, cohort,
store and data-health reports.  Every report is a function from DataFrames
to a lazy DataFrame built from Spark's own operators, so Catalyst plans it
and the same code runs on a laptop or a cluster.

Subpackages:

* ``sources``   -- fixed table schemas and readers, the ``Star`` bundle.
* ``functions`` -- Column builders: exact money arithmetic, bands, cohorts.
* ``operators`` -- reusable steps: current line versions, top-k, statistics,
  sketches, key checks.
* ``plans``     -- the reports themselves and the batch loading jobs.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

from tillroll.session import build_session, checkpoint_dir
from tillroll.sources.tables import Star, load_star, read_table

__all__ = ["Star", "build_session", "checkpoint_dir", "load_star", "read_table"]
