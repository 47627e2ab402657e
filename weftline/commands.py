"""Shared CLI helpers. The exit code is 0 on success and 1 on any failure."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from weftline.errors import WeftlineError
from weftline.settings import session_builder

logger = logging.getLogger(__name__)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Call the parsed ``job`` with a SparkSession and the other options, and return the exit code.

    Uses the session configured by ``spark-submit``, falling back to a local one.
    """
    try:
        options = vars(parser.parse_args(argv))
    except SystemExit as exc:
        return 1 if exc.code else 0
    job = options.pop("job")
    try:
        job(session_builder(f"weftline {job.__name__}").getOrCreate(), **options)
    except (WeftlineError, ValueError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    except Exception:
        logger.exception("the job failed")
        return 1
    return 0
