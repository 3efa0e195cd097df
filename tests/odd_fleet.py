"""Generate a small, fully synthetic fleet dataset with frequent edge cases and malformed records.

Values are drawn from small pools so that ties, duplicates, case variants and orphans often co-occur.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tidemark.sources import tables

# Characters that uppercase to two, such as ß, are tested separately: DuckDB maps them differently.
SKUS = [
    "KA-1",
    "ka-1",
    "KA-1 ",
    "KÄ-1",
    'q"t',
    "b\\s",
    "<a&b>",
    " x",
    "📦",
    "",
    "tab\t",
    "ж",
]
SITES = [1, 2, 3]
EDGE_CASE_KEYS = [
    '{"id":"1"}',
    '{"ID ":"1"}',
    '{"id":"2","part":"a"}',
    '{"part":"a","id":"2"}',
    '{"id":7,"ok":true,"gone":null,"nested":{"a":[1,2]}}',
    '{ "site_no" : 2, "sku" : "KA-1" }',
    '{"site_no":"01","sku":"KA-1"}',
    '{"site_no":"x","sku":"KA-1"}',
    '{"site_no":"1","sku":"KA-1"',
    '{"site_no":"1"}',
    '{"id":"1"} and more',
    '[{"id":"1"}]',
    "{'id':'1'}",
    "{}",
    "",
    None,
]
MANIFESTS = [
    '<entities><entity schema="S&amp;" entity=" T"><primary_keys name="k">'
    "<column_name>id</column_name><column_name> a&lt;b </column_name><column_name/>"
    "</primary_keys></entity></entities>",
    '<?xml version="1.0"?>\n<entities>\n  <entity>\n  <primary_keys>\n'
    "  <column_name>é</column_name>\n  </primary_keys>\n  </entity>\n"
    '<entity entity="U"><primary_keys name=""><column_name>id</column_name></primary_keys>'
    "</entity></entities>\n<!-- end -->",
    "<entities><entity><primary_keys><column_name>id</column_name></primary_keys></entity>",
    "<entities><entity><primary_keys><column_name>a&b</column_name>"
    "</primary_keys></entity></entities>",
    "<entities><entity><primary_keys><column_name>id</column_name>"
    "</primary_keys></entity></entities>x",
    '<entities><entity><primary_keys name="k"/></entity><entity/></entities>',
    "<entities/>",
    "",
    None,
]
CHANGE_ELEMENTS = [
    '<change version="5" operation="U"><context>AQI=</context><b> 1 </b><a>&lt;"\\</a></change>',
    '<change version="6"><context/><e>1</e><d>2</d><c>3</c><b>4</b><a/></change>',
    '\n  <change version="3000000000" operation="d ">\n  <id>📦\n</id>\n  </change>\n',
    '<change version="-1" operation="I"/>',
]
MALFORMED_CHANGE_ELEMENTS = [
    '<change version="n/a"><id>1</id></change>',
    '<change version="1.5"><id>1</id></change>',
    '<change operation="I"><id>1</id></change>',
    '<change version="7"><context>AQ?=</context></change>',
    '<change version="7"><id>a & b</id></change>',
]


class _FleetGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def spelled(self, *names: str) -> str:
        return self.pick(str.upper, str.lower, str)(self.pick(*names)) + self.pick(
            "", "", " "
        )

    def time(self) -> datetime:
        """Return a random timestamp, often exactly at midnight or one microsecond after it."""
        day = self.pick(1, 2, 4, 5, 7)
        hour = self.pick(0, 0, 7, 13, 22)
        return datetime(2024, 5, day, hour) + timedelta(
            microseconds=self.pick(0, 0, 1, 900_000)
        )

    def location(self) -> dict:
        return {
            "server_name": self.spelled(".", "Node"),
            "database_name": self.spelled("a", "é", "e"),
        }

    def table_name(self) -> dict:
        return {
            "schema_name": self.spelled("Depot"),
            "name": self.spelled("Bin", "Tag]", "R&D", "Ü"),
        }

    def entity(self) -> int:
        return self.pick(3, self.randint(1, 26))

    def with_repeats(self, records: list) -> list:
        with_duplicates = records + records[::7] + records[:1] * 8
        return self.sample(with_duplicates, len(with_duplicates))

    def authorities(self):
        yield (1, "Main", "a", ".", None, None, 48, True)
        yield (2, "Gone", "x", "Node", None, None, None, True)
        for authority_id in range(3, 7):
            yield self.location() | {
                "authority_id": authority_id,
                "name": self.spelled("North", "Süd", "Sud"),
                "retention_hours": self.pick(None, 0, 48, 72),
                "active": authority_id % 2 == 0,
            }

    def entities(self):
        yield (3, 1, "DEPOT", "BIN", True, 0)
        for entity_id in [1, 2, *range(4, 25)]:
            yield self.table_name() | {
                "entity_id": entity_id,
                "authority_id": self.pick(1, self.randint(1, 7)),
                "active": self.pick(True, True, True, False, None),
                "min_valid_version": self.pick(0, 0, 0, 30_000_000),
            }

    def entity_keys(self):
        yield (99, 3, "sku")
        for key_id in self.sample(range(1, 60), 40):
            yield (
                key_id,
                self.randint(1, 26),
                self.spelled("id", "part", "a]b", "x<y"),
            )

    def source_tables(self):
        yield (".", "a", 0, "Depot", "Bin", True, MANIFESTS[0], None)
        locations = [
            (".", "a"),
            (".", "A "),
            ("NODE", "é"),
            ("node", "e"),
            (".", "e"),
            ("Far", "new"),
        ]
        for server, database in locations:
            table_count = 14 if database == "a" else self.randint(1, 5)
            for table_no in range(1, table_count + 1):
                foreign_keys = [
                    self.foreign_key(table_no) for _ in range(self.pick(0, 1, 1, 2, 3))
                ]
                yield self.table_name() | {
                    "server_name": server,
                    "database_name": database,
                    "table_no": table_no,
                    "tracked": self.random() < 0.3,
                    "key_manifest": self.pick(*MANIFESTS[:2], *MANIFESTS),
                    "foreign_keys": self.maybe(foreign_keys),
                }

    def foreign_key(self, table_no: int):
        referenced_table_no = table_no + self.pick(1, 1, 1, 1, 2, 3, 0, -1)
        fields = (
            self.pick("fk", "FK"),
            referenced_table_no,
            self.pick(1, 2),
            self.pick("a", "b]"),
            self.pick("c", "C"),
        )
        return self.maybe(tuple(self.maybe(field, 0.95) for field in fields), 0.95)

    def registration_requests(self):
        table_names = [
            "Depot.Bin",
            " depot.bin ",
            "depot .tag]",
            "Depot. Ü",
            "a.b.c",
            ".x",
            "x.",
            "",
            "N.é",
        ]
        requests = []
        for request_id in range(1, 41):
            location = self.pick(
                self.location(),
                {"server_name": self.spelled("Far", "Lost"), "database_name": "new"},
            )
            requests.append(
                {name: self.maybe(value, 0.93) for name, value in location.items()}
                | {
                    "request_id": request_id,
                    "requested_at": self.time(),
                    "name": self.maybe(
                        self.spelled("Main", "North", "Süd", "Fresh", "Fresh")
                    ),
                    "endpoint": self.maybe(f"TCP://node.invalid:{request_id}", 0.7),
                    "broker": self.maybe(f"broker-{request_id}", 0.7),
                    "retention_hours": self.maybe(request_id),
                    "table_list": self.maybe(",".join(self.choices(table_names, k=3))),
                }
            )
        return self.with_repeats(requests)

    def row_key(self):
        sku = (
            self.pick(*SKUS)
            .replace("\\", "\\\\")
            .replace('"', '\\"')
            .replace("\t", "\\t")
        )
        bin_key = f'{{"site_no":"{self.pick(*SITES)}","sku":"{sku}"}}'
        return self.pick(
            bin_key, self.pick(*EDGE_CASE_KEYS), '{"site_no":"1","sku":"KA-1"}'
        )

    def version(self) -> int:
        return self.pick(
            self.randint(1, 14) * 5_000_000, self.randint(1, 70) * 1_000_000
        )

    def context(self):
        return self.pick(
            None, None, b"", b"sync:replica", b"sync:replica", bytes(range(128))
        )

    def change_journal(self):
        changes = {}
        for i in range(2400):
            change_key = self.entity(), self.row_key(), self.version()
            if i % 3 == 0:
                change_key = (
                    3,
                    '{"site_no":"2","sku":"KA-1"}',
                    self.randint(1, 70_000_000),
                )
            elif i % 40 == 1:
                change_key = *change_key[:2], self.pick(None, 0, -5, 2**40)
            operation = self.pick(*"IUUUD" * 6, "X", "u", "D ", "", None)
            changes[change_key] = (
                *change_key,
                operation,
                self.context(),
                self.time(),
                self.time(),
            )
        return self.with_repeats(list(changes.values()))

    def version_log(self):
        for run_id in self.sample(range(1, 110), 90):
            version = self.maybe(
                self.pick(-5, *range(5_000_000, 40_000_000, 5_000_000)), 0.6
            )
            change_count = self.pick(0, 0, 0, 1, 4, 900, -1)
            seconds = self.pick(0, 1, 2, 4000, -3)
            yield (run_id, self.entity(), version, change_count, self.time(), seconds)

    def item_log(self):
        for item_id in self.sample(range(1, 900), 600):
            run_id = self.pick(self.randint(1, 4), self.randint(1, 130))
            row_key = self.row_key() or ""
            version = self.pick(self.version(), self.version(), 9, 10, -1)
            yield (
                item_id,
                run_id,
                version,
                self.pick(*"IUUDD", "x"),
                self.context(),
                row_key,
            )

    def balance_snapshots(self):
        bin_keys = [(site, sku) for site in SITES for sku in SKUS]
        payloads = {bin_key: self.payload() for bin_key in bin_keys}
        snapshot_rows = []
        for snapshot_no, version in [(1, 10), (2, 30), (3, 25), (4, 35), (7, 35)]:
            for bin_key in self.sample(bin_keys, 28):
                if self.random() < 0.4:
                    column_index = self.randrange(9)
                    payloads[bin_key][column_index] = self.payload()[column_index]
                metadata = (
                    snapshot_no,
                    self.time(),
                    version * 1_000_000 - self.pick(0, 1),
                )
                snapshot_rows.append((*metadata, *bin_key, *payloads[bin_key]))
        return self.with_repeats(snapshot_rows)

    def payload(self) -> list:
        # The first timestamp falls in the America/New_York DST gap.
        counted_at = self.pick(
            datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 1)
        )
        values = [
            self.pick("b", "B", str(self.randint(1, 40))),
            self.randint(0, 50),
            Decimal(self.randint(-20, 20)) / 2,
            self.pick("open", "open ", "counting", "Counting"),
            self.pick(True, False),
            self.pick("", "null", 'a"b\\c\nd/é'),
            counted_at,
            self.pick(*SITES),
            self.pick("KA-1", *SKUS),
        ]
        return [self.maybe(value, 0.9) for value in values]

    def change_envelopes(self):
        return self.with_repeats(
            [(n, self.entity(), self.time(), self.body()) for n in range(80)]
        )

    def body(self):
        def maybe_corrupt(value, *replacements):
            return self.pick(*replacements) if self.random() < 0.1 else value

        changes = [
            maybe_corrupt(self.pick(*CHANGE_ELEMENTS), *MALFORMED_CHANGE_ELEMENTS)
            for _ in range(3)
        ]
        header = {
            "max_version": maybe_corrupt(self.maybe(self.version()), "high", ""),
            "processed": maybe_corrupt(
                self.time().isoformat(), None, "2024", "2024-13-01T00:00:00"
            ),
            "change_count": maybe_corrupt(self.randint(0, 3), None, "many"),
            "all_changes": self.maybe("".join(changes[: self.randint(0, 3)])),
        }
        content = "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in header.items() if text is not None
        )
        root = maybe_corrupt("entity_changes", "changes")
        attribute = maybe_corrupt(' entity="R&amp;D.Ü "', "")
        body = f"<{root}{attribute}>{content}</{root}>"
        return maybe_corrupt(body, None, "", body[:-9], body + "<more/>")

    def error_log(self):
        for error_id in self.sample(range(1, 400), 200):
            offset = timedelta(
                seconds=150 * self.randint(0, 60), microseconds=self.pick(0, 0, 1)
            )
            yield {
                "error_id": error_id,
                "error_number": self.pick(1, 1, 2, None),
                "description": self.maybe(f"failure {error_id}"),
                "logged_at": self.maybe(datetime(2024, 3, 10, 1) + offset),
                "procedure_name": self.pick("load", "Load", None),
                "machine_name": self.maybe(
                    self.spelled("collector", "collector", "spare")
                ),
            }

    def statement_calls(self):
        values = ["a", "A", " b ", "", "é", "e", "É", "{0}", "{2}", "$1\\", "\tc"]
        for call_id in range(80):
            template = " ".join(
                self.choices(["{0}", "{1}", "{2}", "{01}", "{", "{{0}}"], k=4)
            )
            value_list = [
                self.maybe(value)
                for value in self.choices(values, k=self.randint(0, 3))
            ]
            delimited_values = ",".join(self.choices(values, k=self.randint(0, 6)))
            yield (
                call_id,
                self.maybe(template),
                self.maybe(delimited_values),
                self.maybe(value_list, 0.4),
            )

    def key_exports(self):
        keys = sorted({row_key for _, row_key, *_ in self.change_journal()}, key=str)
        export_rows = [(25, 1, self.time(), None)]
        for entity_id in range(2, 25):
            for version in self.sample(
                range(0, 80_000_000, 10_000_000), self.randint(1, 3)
            ):
                taken_at, sampled_keys = self.time(), self.sample(keys, len(keys) // 2)
                export_rows += [
                    (entity_id, version, taken_at, key) for key in sampled_keys
                ]
        return self.with_repeats(export_rows)


INPUT_TABLES = (
    *tables.REGISTRY_TABLES,
    tables.REQUESTS,
    tables.JOURNAL,
    tables.VERSION_LOG,
    tables.ITEM_LOG,
    tables.SNAPSHOTS,
    tables.ENVELOPES,
    tables.ERROR_LOG,
    tables.STATEMENTS,
    tables.KEY_EXPORTS,
)


def write(folder, seed: int) -> None:
    """Generate all input tables and write them to ``folder`` as Parquet."""
    generator = _FleetGenerator(seed)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, getattr(generator, table.name)()),
            table.path_in(folder),
        )
