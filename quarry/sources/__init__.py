"""Reading raw inputs and writing outputs.

* :mod:`quarry.sources.tables`  declared schemas and readers for the raw tables
* :mod:`quarry.sources.files`   delimited text, CSV, snapshots and failure logs
* :mod:`quarry.sources.stored`  a stored table replaced atomically
* :mod:`quarry.sources.parted`  a stored table that grows by named parts
* :mod:`quarry.sources.table_set`  tables and models that change together
* :mod:`quarry.sources.jdbc`    relational databases through Spark's JDBC source
"""

from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.parted import PartedTable
from quarry.sources.table_set import TableSet

__all__ = ["SCHEMAS", "read_table",
            "PartedTable", "TableSet"]
