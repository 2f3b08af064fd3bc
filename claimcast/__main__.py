"""Entry point for ``python -m claimcast`` and for ``spark-submit``."""

from claimcast.cli import main

if __name__ == "__main__":
    main()
