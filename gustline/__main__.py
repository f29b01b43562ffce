"""CLI entry point: run ``python -m gustline`` or pass this file to ``spark-submit``."""

from gustline.cli import main

if __name__ == "__main__":
    main()
