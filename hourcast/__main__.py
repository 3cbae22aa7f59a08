"""Entry point for `python -m hourcast` and `spark-submit`."""

import sys

from hourcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
