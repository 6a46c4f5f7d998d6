"""Run ``python -m feedworks --help`` for the list of jobs."""

from feedworks.cli import main

main()
