"""``python -m tagloom``: see :mod:`tagloom.cli`."""

import sys

from tagloom.cli import main

sys.exit(main())
