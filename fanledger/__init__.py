"""Creator-subscription analytics on Spark.

Reports, dashboards, audits, gated write jobs and streaming jobs over the
tables of a platform where fans subscribe to creators' tiers, are invoiced
monthly, and comment on and react to posts.  Every job is a DataFrame
transformation planned by Catalyst; see README.md for the catalogue.
"""

from fanledger.sources.tables import Tables

__all__ = ["Tables"]
