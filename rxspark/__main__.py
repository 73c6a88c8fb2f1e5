"""CLI entry point. This is also the application file to pass to `spark-submit`."""

import sys

from rxspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
