"""Entry point for ``python -m gridlake``."""

from gridlake.cli import main

raise SystemExit(main())
