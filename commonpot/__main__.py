"""Entry point for `python -m commonpot` and for spark-submit."""

from commonpot.cli import main

if __name__ == "__main__":
    main()
