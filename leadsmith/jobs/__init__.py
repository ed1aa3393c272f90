"""Job entry points: each takes ``(spark, base)``, reads the tables it needs
from the workspace folder ``base`` and returns the result as a DataFrame."""
