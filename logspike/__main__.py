"""Run as ``python -m logspike``, or pass this file to ``spark-submit``."""

from logspike.cli import main

main()
