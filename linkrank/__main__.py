"""Command-line entry point: ``python -m linkrank``."""

from linkrank.cli import main

raise SystemExit(main())
