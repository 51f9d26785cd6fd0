"""ledgerlens: Spark jobs for campus prepaid-card transaction ledgers.

The package imports, validates, searches, changes and exports card
transactions; keeps a running balance per card; summarises activity by
period, merchant, location and time of day, overall or per cohort; screens
for cards with low weekly spend; and flags unusually large or rapid
purchases.  Every operator is a DataFrame -> DataFrame transformation built
from native Spark expressions, so Catalyst plans the work and the cluster
runs it.
"""

__version__ = "0.1.0"
