"""Retry logic for the stages of scheduled jobs."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

T = TypeVar("T")

RETRY_DELAY_S = 60.0


def with_one_retry(
    stage: str, work: Callable[[], T], delay_s: float = RETRY_DELAY_S
) -> T:
    """Call ``work`` and return its result, retrying once after ``delay_s`` seconds on failure.

    ``work`` must be idempotent. If the retry also fails, its exception propagates.
    """
    try:
        return work()
    except Exception:
        log.exception("the %s stage failed; trying again in %g s", stage, delay_s)
    time.sleep(delay_s)
    return work()
