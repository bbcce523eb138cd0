"""``python -m adtally``: run a batch job from the command line."""

import sys

from adtally.cli import main

sys.exit(main())
