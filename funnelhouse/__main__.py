"""Entry point for `python -m funnelhouse` and `spark-submit`."""

import sys

from funnelhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
