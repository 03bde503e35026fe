"""claimflow: insurance-claim work-queue reconciliation and audit reporting on Spark.

The package turns raw work-queue captures and claim source tables into a tracked
history of each account's queue moves and derived status, and produces the audit
programs' productivity and backlog reports.  Every operator is a function from
DataFrames to DataFrames; reading and writing stay in :mod:`claimflow.sources`.
"""

__version__ = "0.1.0"
