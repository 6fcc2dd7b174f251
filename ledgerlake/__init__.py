"""Card-transaction warehouse and fraud reporting on Spark DataFrames.

The package turns daily card-transaction feed files into a small warehouse:
validated and de-duplicated facts, slowly changing dimensions for terminals,
clients, accounts and cards (full history and current state), load audit and
table profiles, and a daily fraud report built from four rules.  Everything is
expressed as DataFrame transformations so that Catalyst plans the joins,
windows and aggregations and the work scales with the cluster.
"""

__all__ = ["schemas", "session"]
