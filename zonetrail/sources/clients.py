"""DNS lookups with retries, run in executor Python workers during bulk resolution.

This module imports nothing from the rest of the package and is pickled by value, so executors need
only the client's own dependencies.
"""

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = pa.schema(
    {
        "rcode": pa.string(),
        "answers": pa.list_(pa.string()),
        "ttl": pa.int32(),
        "tries": pa.int32(),
        "resolved_at": pa.timestamp("us", "UTC"),
    }
)


class Reply(NamedTuple):
    """The result of one attempt. ``rcode`` is a DNS response code, ``TIMEOUT``, or a client-specific error name."""

    rcode: str
    answers: Sequence[str] = ()
    ttl: int | None = None


# Called concurrently as client(name, record_type, timeout, nameservers), so it must be thread-safe.
# Clients return DNS failures as replies. Any exception raised by a client fails the job.
LookupClient = Callable[[str, str, float, Sequence[str]], Reply]


@dataclass(frozen=True)
class LookupOptions:
    """Configuration for DNS lookups.

    Attributes:
        timeout: Timeout per attempt, in seconds.
        nameservers: Resolvers to query. If empty, the client uses its own default.
        max_attempts: Maximum attempts per lookup. Any attempt that returns no answer is retried.
        retry_wait: Minimum delay between attempts of a lookup, in seconds.
        max_concurrency: Maximum concurrent lookups across the cluster.
        wave_size: Maximum lookups before results are persisted, which bounds the work lost on interruption.
    """

    timeout: float = 5.0
    nameservers: Sequence[str] = ()
    max_attempts: int = 2
    retry_wait: float = 1.0
    max_concurrency: int = 256
    wave_size: int = 1_000_000

    def __post_init__(self):
        limits = (self.max_attempts, self.max_concurrency, self.wave_size)
        if self.timeout <= 0 or self.retry_wait < 0 or min(limits) < 1:
            raise ValueError(f"lookup options out of range: {self}")


def dnspython_client(
    name: str, record_type: str, timeout: float, nameservers: Sequence[str]
) -> Reply:
    """Query live nameservers. Requires the optional ``dnspython`` package on the executors."""
    import dns.exception
    import dns.resolver

    resolver = dns.resolver.Resolver(configure=not nameservers)
    resolver.nameservers = list(nameservers or resolver.nameservers)
    try:
        rrset = resolver.resolve(
            name, record_type, lifetime=timeout, raise_on_no_answer=False
        ).rrset
    except dns.exception.DNSException as exc:
        rcode_by_exception = {
            dns.resolver.NXDOMAIN: "NXDOMAIN",
            dns.exception.Timeout: "TIMEOUT",
        }
        matching_rcodes = (
            rcode
            for exc_type, rcode in rcode_by_exception.items()
            if isinstance(exc, exc_type)
        )
        return Reply(next(matching_rcodes, type(exc).__name__))
    if rrset is None:
        return Reply("NOERROR")
    return Reply("NOERROR", [answer.to_text() for answer in rrset], rrset.ttl)


@dataclass
class _Lookup:
    """The state of a lookup after its latest attempt. Fields with defaults are the ``REPLY_SCHEMA`` columns."""

    name: str
    record_type: str
    rcode: str | None = None
    answers: Sequence[str] | None = None
    ttl: int | None = None
    tries: int = 0
    resolved_at: int = 0

    def is_answered(self) -> bool:
        return self.rcode == "NOERROR" and any(
            answer is not None for answer in self.answers or ()
        )

    def try_once(self, client: LookupClient, options: LookupOptions) -> None:
        wait_seconds = self.resolved_at / 1e6 + options.retry_wait - time.time()
        if wait_seconds > 0:
            time.sleep(wait_seconds)
        reply = client(
            self.name, self.record_type, options.timeout, options.nameservers
        )
        self.rcode, self.answers, self.ttl = reply
        self.tries += 1
        self.resolved_at = time.time_ns() // 1000


def ask_in_batches(
    batches: Iterator[pa.RecordBatch],
    client: LookupClient,
    options: LookupOptions,
    threads: int,
) -> Iterator[pa.RecordBatch]:
    """Resolve each row's ``name`` and ``record_type``, and append the final reply as new columns.

    Retries start after all first attempts in a batch, so retry delays overlap instead of accumulating.
    """
    with ThreadPoolExecutor(threads) as pool:
        map_fn = pool.map if threads > 1 else map
        for batch in batches:
            lookups = list(
                map(
                    _Lookup, batch["name"].to_pylist(), batch["record_type"].to_pylist()
                )
            )
            for _ in range(options.max_attempts):
                pending = [lookup for lookup in lookups if not lookup.is_answered()]
                list(map_fn(lambda lookup: lookup.try_once(client, options), pending))
            replies = pa.RecordBatch.from_pylist(list(map(vars, lookups)), REPLY_SCHEMA)
            yield pa.record_batch(
                batch.columns + replies.columns,
                batch.column_names + replies.column_names,
            )
