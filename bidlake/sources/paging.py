"""Feed pagination: page offsets, retries and end-of-feed detection."""

import logging
import time
from dataclasses import dataclass

from bidlake.errors import FeedError
from bidlake.sources.feeds import Feed, Fetch

Failures = dict[int, list[str]]
"""Errors from failed requests so far, keyed by page number."""


@dataclass(frozen=True)
class PagingConfig:
    """Page size and retry settings."""

    page_size: int = 2000
    attempts: int = 3
    retry_delay: float = 5.0
    pages_per_task: int = 250
    """Limits how many pages are refetched when a task is lost."""

    def __post_init__(self):
        if (
            min(self.page_size, self.attempts, self.pages_per_task) < 1
            or self.retry_delay < 0
        ):
            raise ValueError(
                "page_size, attempts and pages_per_task must be positive, and retry_delay not negative."
            )

    def offset(self, page: int) -> int:
        """Return the start offset of a page. Page numbers are 1-based."""
        if page < 1:
            raise ValueError("Pages are counted from 1.")
        return (page - 1) * self.page_size

    def request(
        self,
        fetch: Fetch,
        page: int,
        limit: int | None = None,
        failures: Failures | None = None,
    ) -> list[str]:
        """Fetch a page, or its first ``limit`` records, with retries. Raises ``FeedError`` once attempts are exhausted.

        Calls that are passed the same ``failures`` share each page's retry budget.
        """
        offset = self.offset(page)
        errors = [] if failures is None else failures.setdefault(page, [])
        while len(errors) < self.attempts:
            try:
                return fetch(offset, limit or self.page_size)
            except Exception as exc:
                errors.append(repr(exc))
                logging.getLogger(__name__).warning(
                    "Attempt %d at page %d: %r", len(errors), page, exc
                )
            if len(errors) < self.attempts:
                time.sleep(self.retry_delay)
        raise FeedError(f"Page {page} failed {len(errors)} times: {errors[-1]}")


def fetch_page(
    feed: Feed,
    page: int = 1,
    limit: int = PagingConfig.page_size,
    funding_year: str | None = None,
) -> list[str]:
    """Fetch a single page of JSON records, with page size ``limit``, to preview the feed."""
    with feed.open(funding_year) as fetch:
        return PagingConfig(page_size=limit).request(fetch, page)


def find_end_page(
    fetch: Fetch,
    paging: PagingConfig,
    first_page: int,
    last_page: int | None,
    failures: Failures,
) -> int:
    """Return the first page at or after ``first_page`` that appears empty, or ``last_page`` if no earlier one does.

    Uses exponential search followed by binary search, probing with single-record requests.
    """

    def is_before_end(page: int) -> bool:
        try:
            return (last_page is None or page < last_page) and bool(
                paging.request(fetch, page, 1, failures)
            )
        except FeedError:
            # Defer the failure to the scan, since this page may be past the end of the feed.
            return False

    low, high = first_page - 1, first_page
    while is_before_end(high):
        low, high = high, high + (high - first_page + 1)
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if is_before_end(mid) else (low, mid)
    return high
