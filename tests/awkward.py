"""Generate small random tables with frequent ties, duplicates, nulls, orphan rows, cycles and malformed text.

All names, keys and malformed values are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.support import at_minute

REGULAR_NAMES = [f"d{i}.test" for i in range(24)]
NAMES = [
    *REGULAR_NAMES,
    *[
        "",
        "test",
        "sub.d1.test",
        "deep.sub.d1.test",
        ".d2.test",
        "a b.test",
        "bücher.test",
        "例.test",
    ],
    *[
        "😀.test",
        "\N{FULLWIDTH LATIN SMALL LETTER A}.test",
        'http://x.test/a,b?q="1"',
        "x" * 320 + ".test",
    ],
]
# Maps run id to start day. The ids have gaps and cross multiples of 64.
RUN_DAYS = {1: 1, 2: 2, 62: 4, 63: 5, 64: 7, 66: 8, 200: 9}
RUN_IDS = list(RUN_DAYS)
UNFINISHED_RUN_IDS = [62, 200]
UNKNOWN_RUN_ID = 65
RECORD_TYPES = ["A", "AAAA", "MX", "TXT", "NS", "CNAME", "ns"]
STATUSES = ["ok"] * 8 + [
    "noanswer",
    "noanswer",
    "nxdomain",
    "timeout",
    "error",
    "OK",
    "refused",
]
RCODES = ["NOERROR"] * 5 + ["NXDOMAIN", "TIMEOUT", "SERVFAIL", "noerror", None]

MALFORMED_VALUES = [
    "",
    ".",
    " ",
    "junk",
    "01.2.3.4",
    "1.2.3.256",
    "1.2.3.4\n",
    "10  two.test.",
    "123456 big.test.",
    "10 a b",
]
TXT_VALUES = [
    '""',
    '" "',
    '"a" " " "b"',
    '"a"  "b"',
    '"open',
    r'"ends in a backslash\"',
    r'"say \"hi\" \\ \065\256\12"',
    r'"b\195" "\188ro"',
    r'"bad \255\254"',
    r'"surrogate \237\160\128"',
    r'"a\" \"b"',
    '"line\nbreak \\😀"',
    '"ok"\n',
    '"v=spf1"',
    '"V=SPF1  A/24 +MX:Mail.Test/8 ~ip4:1.2.3.0/8 exp= - ?all -all"',
    '"v=sp" "f1 all"',
    '" v=spf1 ~all"',
    '"v=spf10 -all"',
    '"v=spf1 include: -include:d1.test"',
    '"v=DKIM1; k=ed25519; " "p=MADE+UP=="',
    '"v=dkim1;p=MADE+UP==;p=SECOND"',
    '"v=DKIM1; p="',
    '"v=DKIM1; P=UPPER; k="',
    '"v=DKIM12; p=NO"',
]
URLS = [
    *[
        "http://A.test/x",
        "HTTPS://a.test.:8080?q",
        "ftp://user:pw@x@b.test:#f",
        "http://c.test:80:80/",
    ],
    *[
        "http://.../",
        "http://bücher.test",
        "a.test",
        "1http://a.test",
        "http://[::1]/",
        "http://a.test\n",
        None,
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every history and input table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def time_in(self, run_id: int) -> datetime | None:
        """Return a nullable timestamp, usually the run's start but often backdated so it can tie with an earlier run."""
        return self.maybe(
            at_minute(
                1440 * (RUN_DAYS.get(run_id, 6) - self.choice([0, 0, 0, 0, 1, 3]))
            )
        )

    def host(self) -> str:
        name = self.choice([*NAMES, "outside.example"])
        return self.choice(
            [f"{name}.", f"{name}.", name, f"{name.upper()}..", f"ns1.{name}."]
        )

    def value(self, record_type: str | None) -> str:
        if self.random() < 0.08:
            return self.choice(MALFORMED_VALUES)
        match record_type:
            case "A":
                return f"10.0.{self.randrange(4)}.{self.randrange(0, 256, 17)}"
            case "AAAA":
                return f"2001:db8::{self.randrange(90)}"
            case "MX":
                return self.choice(
                    [
                        "0 .",
                        *(
                            f"{priority} {self.host()}"
                            for priority in ("5", "10", "010")
                        ),
                    ]
                )
            case "TXT":
                spf_prefix = self.choice(["include:", "+include:", "redirect="])
                return self.choice(
                    [
                        self.choice(TXT_VALUES),
                        f'"v=spf1 {spf_prefix}{self.host()} -all"',
                    ]
                )
        return self.host()

    def ttl(self, name: str | None) -> int | None:
        if name in REGULAR_NAMES[:5]:
            return self.maybe(self.choice([0, 30, 60, 61, 90]))
        return self.maybe(self.choice([60, 300, 301, 86400, 2**31 - 1]))

    def history(self) -> dict[str, list[tuple]]:
        domains = [
            (3 * i - 5, name, self.time_in(self.choice(RUN_IDS)))
            for i, name in enumerate(NAMES)
        ]
        log, records = [], []
        for domain_id, name, _ in [*domains[:-1], (999, "unregistered", None)]:
            nxdomain_run_ids = self.sample(RUN_IDS, self.choice([0, 0, 2, 5]))
            for record_type in self.sample(RECORD_TYPES, 5):
                baseline_values = [
                    self.value(record_type) for _ in range(self.randint(1, 3))
                ]
                for run_id in self.sample([*RUN_IDS, UNKNOWN_RUN_ID], 7):
                    status = (
                        "nxdomain"
                        if run_id in nxdomain_run_ids
                        else self.choice(STATUSES)
                    )
                    lookup_key = (run_id, domain_id, record_type)
                    if self.random() < 0.96:
                        log.append(
                            (len(log), *lookup_key, status, self.time_in(run_id))
                        )
                    if self.random() < (0.95 if status == "ok" else 0.05):
                        for value in self.choice(
                            [
                                baseline_values,
                                baseline_values,
                                self.choices(baseline_values, k=3),
                            ]
                        ):
                            records.append(
                                (
                                    len(records),
                                    *lookup_key,
                                    value,
                                    self.ttl(name),
                                    self.time_in(run_id),
                                )
                            )
        runs = [
            (
                run_id,
                self.maybe(at_minute(1440 * day)),
                None if run_id in UNFINISHED_RUN_IDS else at_minute(1441.01 * day),
            )
            for run_id, day in RUN_DAYS.items()
        ]
        return {
            "runs": runs,
            "domains": domains,
            "dns_records": records,
            "resolution_log": log,
        }

    def response(self, response_id: int) -> tuple:
        name = self.maybe(self.choice([*NAMES, "new.test"]))
        record_type = self.maybe(self.choice(RECORD_TYPES))
        answers = [
            self.maybe(self.value(record_type), 0.2) for _ in range(self.randrange(3))
        ]
        return (
            *(
                response_id,
                name,
                record_type,
                self.maybe(self.randint(1, 3)),
                self.choice(RCODES),
            ),
            *(
                self.maybe(answers),
                self.ttl(name),
                self.choice([None, "system", "192.0.2.1"]),
            ),
            *(
                self.maybe(self.choice([1, 250, 251, 900, 5000])),
                self.maybe(at_minute(20000 + self.randrange(150))),
            ),
        )

    def result(self, result_id: int) -> tuple:
        name = self.maybe(
            self.choice([*REGULAR_NAMES[:7], "", "new.test"] + ["d0.test"] * 4), 0.03
        )
        record_type = self.maybe(self.choice(["A", "A", "AAAA", "NS"]), 0.03)
        status = self.maybe(self.choice([*STATUSES, "nxdomain", "nxdomain"]), 0.03)
        records = [
            (self.maybe(self.value(record_type)), self.ttl(name))
            for _ in range(self.randrange(3))
        ]
        timestamp = at_minute(30000 + 360 * self.randrange(6) + 15 * self.randrange(10))
        timestamp += timedelta(microseconds=self.choice([0, 0, 0, 1]))
        batch_id = self.choice([3, 4, 7, 20])
        return (
            result_id,
            batch_id,
            name,
            record_type,
            status,
            self.maybe(records + records[:1]),
            self.maybe(timestamp),
        )

    def staged_record(self, existing: tuple) -> tuple:
        record_id = self.choice([existing[0], 10_000 + self.randrange(60)])
        run_id = self.choice([existing[1]] * 8 + [77])
        domain_id = self.choice([existing[2]] * 8 + [777])
        return tuple(
            self.maybe(field, 0.04)
            for field in (record_id, run_id, domain_id, *existing[3:])
        )

    def tables(self) -> dict[str, list[tuple]]:
        history = self.history()
        name_templates = [
            "{}",
            "{}.",
            "\t{}.. ",
            "\x1f{}\N{IDEOGRAPHIC SPACE}",
            "{} .",
            "{}\r\n",
            "\N{ZERO WIDTH SPACE}{}",
        ]
        entries = [
            self.choice(name_templates).format(self.choice([name, name.upper()]))
            for name in NAMES * 2
        ]
        labels = [
            (
                self.choice(history["domains"])[0],
                self.randrange(2),
                self.time_in(self.choice(RUN_IDS)),
            )
            for _ in range(30)
        ]
        invalid_batch = [(-1, 5, None, "A", "ok", [], at_minute(30000))]
        return history | {
            "targets": [
                (entry,)
                for entry in [
                    *entries,
                    "new.test",
                    "domain",
                    " ",
                    " . ",
                    "#x",
                    "\\",
                    '"',
                    None,
                ]
            ],
            "record_types": list(
                enumerate(["MX", "A", "MX", "AAAA", "TXT", "NS", "CNAME", "ns", " CAA"])
            ),
            "responses": self.with_copies([self.response(i) for i in range(-5, 700)]),
            "lookup_results": self.with_copies([self.result(i) for i in range(500)])
            + invalid_batch,
            "staged_records": self.with_copies(
                list(map(self.staged_record, self.sample(history["dns_records"], 120)))
            ),
            "domain_labels": self.with_copies([*labels, (999, 1, at_minute(9000))]),
            "pages": [(url,) for url in URLS * 2],
        }
