"""Entry point for ``python -m tallyway`` and ``spark-submit``."""

from tallyway.cli import main

raise SystemExit(main())
