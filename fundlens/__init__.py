"""fundlens: portfolio analytics for franchise-managed event funds on Apache Spark.

Franchise units run *funds* that a class of members pays into for a contracted
event (a graduation ball).  Money comes in through bills and balance transfers and
leaves through supplier payment requests.  This package turns the operational
tables of that business into four financial reports (projected portfolio, actual
credits and debits, fee payments and fund profiles) and the reusable DataFrame
operators they are built from, plus ingestion, streaming, data-quality and
approximate analytics jobs.

Everything is expressed with the DataFrame API so that Catalyst can push filters
into the Parquet scans, prune columns and pick join strategies, and so that the
same code runs on a laptop and on a large cluster.
"""

from fundlens.rules import Rules, DEFAULT_RULES
from fundlens.sources.catalog import Catalog

__all__ = ["Rules", "DEFAULT_RULES", "Catalog"]
