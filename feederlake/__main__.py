"""CLI entry point for `python -m feederlake`."""

from feederlake.cli import main

raise SystemExit(main())
