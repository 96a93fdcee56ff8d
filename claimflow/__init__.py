"""claimflow: Spark-native batch and streaming analytics for insurance claims.

The library loads claim deliveries, agents, repair vendors, investigations and
raw landed files, keeps the current version of each record, joins them into a
unified claims view and derives fraud and pricing signals (colocation, claim
deviation against a trailing average, claim velocity, repriced premiums,
discount eligibility, suspicious claims).  Every operator is a function over
DataFrames; jobs in ``claimflow.plans`` read tables by name from a folder and
return DataFrames.
"""

__version__ = "0.1.0"
