"""Load database dumps from multiple application versions into one warehouse with PySpark."""

import sys

from pyspark import cloudpickle

from dumpstage.errors import LoadRefused, UnitsFailed
from dumpstage.operators.loads import append, ingest, refresh
from dumpstage.operators.schemas import Evolution
from dumpstage.operators.storing import LoadResult
from dumpstage.settings import DEFAULT_TYPE_MAPS, DumpFormat, LoadRules
from dumpstage.sources.files import list_folder
from dumpstage.storage.warehouse import Warehouse

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DEFAULT_TYPE_MAPS",
    "DumpFormat",
    "Evolution",
    "LoadRefused",
    "LoadResult",
    "LoadRules",
    "UnitsFailed",
    "Warehouse",
    "append",
    "ingest",
    "list_folder",
    "refresh",
]
