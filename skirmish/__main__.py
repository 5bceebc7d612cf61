"""Entry point for `python -m skirmish` and for `spark-submit`."""

from skirmish.cli import main

if __name__ == "__main__":
    main()
