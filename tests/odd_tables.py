"""Small random input tables with frequent key collisions, missing values and malformed records.

All data is synthetic, including the malformed file names, lines and JSON.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from feedworks.operators.dimensions import DIMENSIONS
from feedworks.operators.snapshots import REQUIRED_MEMBERS
from feedworks.sources.feeds import EVENTS, LABELS
from tests.support import RULE_HEADER, make_event, label, march

AGENCIES = ["AB12", "CD34", "EF56", "GH78", "ab12"]
CITIES = ["AAA", "BBB", "aaa", "Zürich", " CCC", ""]
CARRIERS = ["Q1", "Q2", "Q3", "q1"]
CUSTOMERS = ["alpha", "beta"]


class EdgeCaseTableGenerator(Random):
    """Generates the rows of all input tables from one seed."""

    def tables(self) -> dict[str, list]:
        landing_files, feed_files = self._deliveries()
        snapshots = self._snapshots()
        return {
            "landing_files": landing_files + self._lookups(),
            "ad_events": self._events(feed_files),
            "auction_labels": self._labels(feed_files),
            "placements": self._rows(
                9,
                [1, 2, 3, 4, None],
                ["site", None],
                ["home", "HOME", "cart", "", None],
                ["top", None],
            ),
            "bundle_files": self._bundle_names(snapshots),
            "staged_files": snapshots
            + self._history_files()
            + self._rule_files()
            + self._plain_files(),
            "campaign_history": self._versions(
                ["S1", "S2", "S9"], [1, 2, 3, 4], ["a", "b", None], ["a", "b", None]
            ),
            "order_history": self._versions(
                ["a", "b", "c"],
                ["x", "", None],
                ["v", None],
                ["Velmora Media", "velmora media", None],
            ),
            "agency_master": self._master(),
            "optin_rules": self._rule_log(),
            "shop_requests": self._requests(),
            "shop_responses": self._responses(),
        }

    def _rows(self, count: int, *domains: list) -> list[tuple]:
        return [tuple(map(self.choice, domains)) for _ in range(count)]

    def _mostly(
        self, default: object, *alternatives: object, rate: float = 0.1
    ) -> object:
        return self.choice(alternatives) if self.random() < rate else default

    def _time(self, first_day: int = 1, last_day: int = 14) -> datetime:
        return march(
            self.randint(first_day, last_day),
            self.choice([0, 2, 13, 23]),
            self.choice([0, 0, 4, 59]),
        )

    def _file(
        self,
        count: int,
        *domains: list[str],
        delimiter: str = ",",
        header: str = "header",
    ) -> str:
        lines = [
            delimiter.join(self._mostly(row, row[:-1], (*row, "x"), (), (" ",)))
            for row in self._rows(count, *domains)
        ]
        return self.choice(["\n", "\r\n"]).join([header, *lines]) + self._mostly(
            "\n", ""
        )

    def _deliveries(self) -> tuple[list, list[tuple[str, str, datetime]]]:
        landing_files, feed_files = {}, []
        full_day_hours = [
            (feed.name, march(3, hour))
            for feed in (EVENTS, LABELS)
            for hour in range(24)
        ]
        random_hours = [
            (self.choice([EVENTS, LABELS]).name, self._time()) for _ in range(90)
        ]
        for i, (feed, hour) in enumerate(full_day_hours + random_hours):
            delay = (
                1 if i < len(full_day_hours) else self.choice([1, 1, 13, 24, 60, 200])
            )
            arrived_at = hour.replace(minute=0) + timedelta(hours=delay)
            file_names = [
                self._mostly(f"{i}-{part}", f"{i}-0", f"{i - 1}-0")
                for part in range(self.randint(0, 3))
            ]
            body = json.dumps(
                {
                    "path": "/feeds",
                    "files": [
                        self._mostly({"name": n}, {}, n, None) for n in file_names
                    ],
                }
            )
            name = f"{feed}-{self.choice('129')}-{hour:%Y%m%d%H}-{self.randint(1, 3):014d}.json"
            if i >= len(full_day_hours):
                name = self._mostly(
                    name,
                    name + "\n",
                    name.upper(),
                    name.replace("202403", "202413"),
                    "old/" + name,
                )
            landing_files["manifests/" + name] = arrived_at, self._mostly(
                body, body[:-1], f"[{body}]", body + "x", "", "null"
            )
            for path in (f"feeds/{n}" for n in [*file_names, f"{i}-unlisted"]):
                feed_files.append((feed, path, hour))
                if self.random() < 0.9:
                    landing_files[path] = self._mostly(arrived_at, march(12)), ""
        return [(path, *rest) for path, rest in landing_files.items()], feed_files

    def _placed(
        self, feed_files: list, feed: str, count: int
    ) -> list[tuple[int, datetime, str]]:
        matching_files = [file for file in feed_files if file[0] == feed]
        sampled_files = (
            self._mostly(self.choice(matching_files), self.choice(feed_files))
            for _ in range(count)
        )
        return [
            (self.randint(1, 4), self._mostly(hour, self._time(), rate=0.2), path)
            for _, path, hour in sampled_files
        ]

    def _events(self, feed_files: list) -> list[dict]:
        domains = {
            "tag_id": [1, 2, 3, 7],
            "line_item_id": [1, 2, 3, 5],
            "is_imp": [0, 1, 1],
            "is_click": [0, 1],
            "site_id": [1],
        }
        return [
            make_event(
                *base_fields,
                **{
                    name: self._mostly(self.choice(values), None, rate=0.03)
                    for name, values in domains.items()
                },
            )
            for base_fields in self._placed(feed_files, EVENTS.name, 900)
        ]

    def _labels(self, feed_files: list) -> list[tuple]:
        dates = [
            "20240401",
            "20240230",
            "2024041",
            "00000101",
            "00010101",
            "20240401\n",
            "soon",
        ]
        domains = {
            "hst": ["h1", "H1", "é"],
            "pcc": [*AGENCIES, ""],
            "PCC": ["x"],
            "pdt": dates,
            "ecy": CITIES,
            "aac": CITIES,
        }
        rows = []
        for auction_id, timestamp, path in self._placed(feed_files, LABELS.name, 900):
            key = self.choice(list(domains))
            rows.append(
                label(
                    auction_id,
                    timestamp,
                    key,
                    self._mostly(self.choice(domains[key]), None),
                    path,
                )
            )
        return rows

    def _lookups(self) -> list[tuple]:
        flags = [*["true", "true", "false", ""] * 4, "TRUE"]
        starts = ["2024-03-01", "2024-03-01", "2024-03-03", ""]
        ends = [*["2024-03-03", "2030-01-01"] * 3, "2024-02-30"]
        times = [
            "2023-12-16 00:00:00",
            "2023-12-15 23:59:59",
            "2024-03-10 02:30:00",
            "",
            "",
            "2024-03-01 24:00:00",
        ]
        files = {
            "lookups/page_actions": self._file(4, ["HOME", "cart", ""], ["A", "B", ""]),
            "lookups/city_fixes": self._file(
                4, ["ZÜRICH", "AAA", "BBB", ""], ["AAA", "BBB", "ZRH", ""]
            ),
            "lookups/carrier_config": self._file(
                16, [*CARRIERS, ""], flags, starts, ends, flags, flags, flags, times
            ),
            "lookups/carrier_markets": self._file(
                30, [*CARRIERS, ""], CITIES[:3], CITIES
            ),
            "lookups/excluded_agencies": self._file(2, AGENCIES),
            "lookups/group_prefixes": self._file(6, ["BG", "SE", ""], ["A", "A_B", ""]),
            "lookups/subgroup_prefixes": self._file(
                6, ["ST", "PR", "S"], ["C", "B_C", ""]
            ),
            "lookups/fare_categories": self._file(
                8, ["A_C", "A_B_C", "A_B_B_C", "A"], ["X", "Y", "é", "z", ""]
            ),
            "lookups/fare_features": self._file(
                6,
                ["1", "01"],
                [""],
                ["true", ""],
                ["1", "1.0", "-0.0", "0"],
                ["9" * 20],
                starts,
            ),
            self.choice(["lookups/country_regions", "lookups/other"]): "header",
            "history/extract_audit": self._file(
                20,
                ["Velmora Media", ""],
                times,
                ["f", ""],
                ["1", "-2", "", "1.0", " 3"],
            ),
        }
        return [(f"{path}.csv", march(20), content) for path, content in files.items()]

    def _staged(self, kind: str, bundle: str, members: dict[str, str]) -> list[tuple]:
        return [
            (bundle, member, position, kind, content)
            for position, (member, content) in enumerate(members.items(), 1)
        ]

    def _snapshots(self) -> list[tuple]:
        bundles = {}
        for source, env, day, hour in self._rows(
            30, ["S1", "S2", "S3"], ["A", "B"], list(range(8, 22)), [2, 2, 5, 25]
        ):
            members = {}
            for member, fields in REQUIRED_MEMBERS.items():
                domains = [
                    ["1", "2", "01", ""],
                    *[["1", "1", "1", "a", "a", "1.^|", ""]] * (len(fields) - 1),
                ]
                members[member] = (
                    self._file(self.randint(0, 4), *domains, delimiter="|^") + "\n"
                )
                members[f"{member}.aud"] = self._mostly(
                    f"\t{members[member].count(chr(10)) - 1}\n", "9", "", rate=0.004
                )
            members = {
                name: content
                for name, content in members.items()
                if self.random() > 0.002
            }
            bundles[
                f"{source}_{env}_202403{day:02d}{hour:02d}3000_REFERENCE.tar.gz"
            ] = members
        bundles["S3_A_20240320000000_REFERENCE.tar.gz"] = {"Site.txt.aud": "1"}
        return [
            row
            for bundle, members in bundles.items()
            for row in self._staged("snapshot", bundle, members)
        ]

    def _bundle_names(self, snapshots: list[tuple]) -> list[tuple]:
        names = sorted(
            {
                row[0] + suffix
                for row in snapshots
                for suffix in ("", ".tag", ".tag.tag")
            }
        )
        return [(name, march(1), b"") for name in names if self.random() < 0.8]

    def _history_files(self) -> list[tuple]:
        starts = [
            "2019-01-01 00:00:00",
            "2020-03-08 02:30:00",
            "2020-06-01 00:00:00",
            "2020-06-01",
            "",
        ]
        ends = [
            "2021-02-27 23:59:59",
            "2021-02-28 00:00:00",
            "9999-12-31 00:00:00",
            "9999-12-31 23:59:59",
        ]
        rows = []
        for source in ("S1", "S2"):
            members = {
                f"{dimension.name}.txt": self._file(
                    14,
                    *[["a", "b|", ""]] * len(dimension.fields),
                    starts,
                    ends,
                    delimiter="^",
                )
                for dimension in DIMENSIONS
            }
            rows += self._staged("history", source, members)
        return rows

    def _rule_line(self, error_rate: float) -> str:
        values = self._rows(
            1,
            ["NOR", "nor", "SOU"],
            ["**", "**", "XA"],
            ["**", "**", "AB12"],
            ["AIR"],
            ["X1", "x2"],
            ["A", "d"],
        )[0]
        bad_values = [
            "",
            " ",
            "**",
            "N_R",
            "ÄB",
            "XB",
            "ZZ99",
            "HTL",
            '"a,b"',
            '"a\nb"',
            'a"b',
            '"a""b"',
            '"a"b',
            "a\rb",
            "a,b",
        ]
        cells = (
            self._mostly(
                self._mostly(v, f'"{v}"', f" {v}\N{EM SPACE}", rate=0.2),
                *bad_values,
                rate=error_rate,
            )
            for v in values
        )
        return self._mostly(",", ";", rate=error_rate).join(cells)

    def _rule_files(self) -> list[tuple]:
        rows = []
        for i, customer in enumerate([*CUSTOMERS * 3, "nobody"]):
            members = {}
            for part in range(8):
                stem = f"{self.choice(AGENCIES)}_20241939{self.choice(['', '_GDS', f'_{part:02d}'])}"
                name = self._mostly(
                    f"{stem}.csv",
                    f"in/{stem}.CSV",
                    f"{stem}.txt",
                    f"{stem}_1.csv",
                    f"{stem}\n.csv",
                    rate=0.3,
                )
                header = self._mostly(
                    RULE_HEADER,
                    RULE_HEADER.lower(),
                    "\N{BYTE ORDER MARK}" + RULE_HEADER,
                    RULE_HEADER.replace(",", ";"),
                    "",
                    rate=0.2,
                )
                error_rate = self.choice([0, 0, 0.03, 0.2])
                lines = [
                    self._mostly(self._rule_line(error_rate), "")
                    for _ in range(self.randint(0, 5))
                ]
                members[name] = self.choice(["\n", "\r\n"]).join([header, *lines])
            rows += self._staged(
                "rules", f"ads_{customer}_optin_list_2024030{i}_csv.zip", members
            )
        return rows

    def _plain_files(self) -> list[tuple]:
        customers = [*CUSTOMERS * 3, ""]
        static_files = {
            "customer.txt": self._file(3, customers, ["Name", ""]),
            "customer_owner.txt": self._file(16, customers, AGENCIES),
            "customer_region.txt": self._file(10, customers, ["NOR", "SOU", ""]),
            "vendor_type.txt": self._file(6, customers, ["AIR", "AIR", "air"]),
        }
        times = [
            "2024-03-04 00:00:00",
            "2024-03-10 02:30:00",
            "2024-03-10",
            "unknown",
            "",
        ]
        profiles = {
            "profiles.csv": self._file(
                20, [*AGENCIES, "ZZ99", ""], ["P", "Q", ""], ["XP", ""], times
            )
        }
        totals = {
            "totals.csv": self._file(
                20,
                ["2024-03-02", "2024-03-03", "2024-3-4", "total"],
                ["5", "70", "", "1.5"],
                ["", "x"],
            )
        }
        return (
            self._staged("static", "s", static_files)
            + self._staged("profiles", "p", profiles)
            + self._staged("report", "r", totals)
        )

    def _versions(self, *domains: list) -> list[tuple]:
        rows = []
        for values in self._rows(40, *domains):
            start = self._mostly(
                self._time(),
                None,
                datetime(2019, 5, 1),
                self._time() + timedelta(microseconds=1),
                rate=0.3,
            )
            ends = [
                datetime(9999, 12, 31),
                datetime(9999, 12, 31, 23, 59, 59),
                datetime(2020, 1, 1),
                None,
            ]
            rows += [
                (*values, start, self._mostly(self._time(), *ends, rate=0.45))
            ] * self._mostly(1, 2)
        return rows

    def _master(self) -> list[tuple]:
        days = [date(2024, 3, day) for day in (2, 9, 13, 14, 14)]
        load_times = [march(2, 23), march(9), None]
        return self._rows(
            90,
            AGENCIES,
            days,
            [1, 1, 2, None],
            [*CUSTOMERS, None],
            ["M", "N", None],
            ["XA", "XB", None],
            ["NOR", "SOU", "nor", None],
            load_times,
        )

    def _rule_log(self) -> list[tuple]:
        domains = (
            ["NOR", " nor", "SOU\t"],
            ["**", "XA", "xb"],
            ["**", " ** ", *AGENCIES],
            ["AIR", "air", "HTL"],
            ["X1", "x1", "", 'é,"\r\n'],
            ["A", "a ", "D", "X"],
        )
        rules = [
            (i // 10, i % 10, 1 + i // 10 % 2, *codes)
            for i, codes in enumerate(self._rows(150, *domains))
        ]
        rules += [
            (20, i, 2, "NOR", "XA", "**", "CAR", f"V{i}", "A")
            for i in range(self.randint(195, 201))
        ]
        return [(*rule, "f.csv", march(1)) for rule in rules + rules[:20]]

    def _requests(self) -> list[tuple]:
        cities = [*CITIES[:3], None]
        details = self._rows(
            120,
            [*AGENCIES, None],
            cities,
            cities,
            [True, False, None],
            [date(2024, 4, 1), None],
        )
        rows = [
            (request_id, self._time(1, 4), *values)
            for request_id, values in enumerate(details)
        ]
        return rows + rows[:15]

    def _responses(self) -> list[tuple]:
        fares = [
            None,
            *map(
                Decimal, ["0", "-1", "0.01", "100", "100", "250.50", "9999999999999.99"]
            ),
        ]
        codes = ["BGST01", "BGST02", "BGPR01", "SEST01", "bgst01", "BGS", "", None]
        return [
            (
                request_id,
                self._time(1, 5),
                carrier,
                fare,
                self._mostly(self.choices(codes, k=self.randint(0, 3)), None),
            )
            for request_id, carrier, fare in self._rows(
                900, list(range(30, 130)), [*CARRIERS, None], fares
            )
        ]
