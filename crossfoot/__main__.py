"""Run a job with ``python -m crossfoot``, or pass this file to spark-submit."""

from crossfoot.cli import main

if __name__ == "__main__":
    main()
