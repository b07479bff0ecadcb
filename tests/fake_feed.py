"""A fake feed for tests. Requests are logged to a file because they are made on executors."""

import json
import sys
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

from pyspark import cloudpickle

from bidlake.sources.paging import PagingConfig

FAST_PAGING = PagingConfig(page_size=10, retry_delay=0)


@dataclass
class FakeFeed:
    records: list[dict]
    log: Path
    failures: dict[int, int] = field(default_factory=dict)
    """Number of requests that fail at each offset before one succeeds, regardless of their limit."""
    served: dict[int, int] = field(default_factory=dict)
    """Maximum number of records returned at each offset, to simulate truncated pages."""
    hidden_from_probes: int = 0
    """Number of trailing records that are hidden from probes and only appear during the scan."""
    connections: int | None = None

    def open(self, funding_year):
        return nullcontext(partial(self.fetch, funding_year))

    def fetch(self, funding_year, offset, limit):
        with self.log.open("a") as log:
            log.write(json.dumps([funding_year, offset, limit]) + "\n")
        if self.attempts(offset) <= self.failures.get(offset, 0):
            raise ConnectionError("refused")
        records = [
            record
            for record in self.records
            if funding_year in (None, record.get("funding_year"))
        ]
        if limit == 1:
            records = records[: len(records) - self.hidden_from_probes]
        return [
            json.dumps(record)
            for record in records[offset : offset + limit][: self.served.get(offset)]
        ]

    def requests(self) -> list[int]:
        """Return the offset of every full-page request."""
        return [offset for _, offset, limit in self._entries() if limit > 1]

    def attempts(self, offset: int) -> int:
        """Count the requests for ``offset``, regardless of their limit."""
        return [entry[1] for entry in self._entries()].count(offset)

    def years_asked(self) -> set:
        return {year for year, _, _ in self._entries()}

    def _entries(self) -> list[list]:
        return [json.loads(line) for line in self.log.read_text().splitlines()]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
