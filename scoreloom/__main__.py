"""Entry point for `python -m scoreloom` and `spark-submit`."""

import sys

from scoreloom.cli import main

sys.exit(main())
