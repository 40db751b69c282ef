"""CLI entry point for ``python -m wagecurve``, also usable as the spark-submit application file."""

import sys

from wagecurve.cli import main

sys.exit(main())
