"""Entry point for ``python -m dumpstage``, also usable as a ``spark-submit`` script."""

import sys

from dumpstage.cli import main

if __name__ == "__main__":
    sys.exit(main())
