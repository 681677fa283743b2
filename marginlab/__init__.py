"""marginlab: margin analysis and cost allocation on Spark.

The library turns a bottler's sales ledger, billing conditions, general-ledger
postings and cost tables into a reconciled profit-and-loss statement down to
the invoice line.  Every operator is a lazy ``DataFrame`` transformation built
from Spark's own functions, so Catalyst plans, prunes and pushes down the whole
chain; only the job functions in :mod:`marginlab.plans.jobs` write anything.
"""

from marginlab.config import PnlConfig, DEFAULT_CONFIG
from marginlab.sources.tables import Tables, tables
from marginlab.session import build_session, shared_dir

__all__ = ["PnlConfig", "DEFAULT_CONFIG", "Tables", "tables", "build_session", "shared_dir"]
