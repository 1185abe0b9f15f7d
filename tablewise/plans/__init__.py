"""Built-in jobs. Each takes a SparkSession and a directory of ``tablewise.datasets`` tables, and returns its result.

Jobs that write tables accept a target ``schema`` or ``output`` directory, and by default create one in the shared
directory. If a job can be expressed in SQL, the equivalent query is in ``<job>.sql`` next to its module.
"""

from datetime import datetime

# Cutoff timestamp of the bundled datasets. Jobs never read the system clock; pass ``as_of`` for other data.
AS_OF = datetime(2024, 4, 15)
