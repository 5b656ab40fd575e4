"""``python -m ballpark``: see :mod:`ballpark.cli`."""

import sys

from ballpark.cli import main

sys.exit(main())
