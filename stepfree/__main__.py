"""Run a stepfree job from the command line: ``python -m stepfree <job> <data folder>``."""

import sys

from stepfree.cli import main

sys.exit(main())
