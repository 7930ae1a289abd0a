"""Revenue and customer analytics for payment ledgers, built on Spark DataFrames.

Every operator takes and returns DataFrames and groups by tenant, so one job
covers all tenants at once. See README.md for the module map.
"""

__version__ = "0.1.0"
