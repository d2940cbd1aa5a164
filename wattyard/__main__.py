"""CLI entry point. Run with ``python -m wattyard`` or pass this file to ``spark-submit``."""

from wattyard.cli import main

if __name__ == "__main__":
    main()
