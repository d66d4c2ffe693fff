"""Small edge-case inputs with ties, nulls, duplicates, hot keys and malformed responses.

All data is synthetic, including the names and the deliberately corrupted JSON.
Values are drawn from small ranges to force collisions, with a skew toward the first value of each range.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

PROJECTS = ["1", "7", "007", "2", "unlisted"]
PROJECT_NAMES = ["Rent 24/7", "Ёж, it's 100%", "a=b", "Unlisted"]
TEXTS = [
    "plain",
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    "a;b,c",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "NA",
    "null",
    "Ёлка 🚗",
    '{"id":1}',
    "[1]",
    "0",
    "1.0E7",
]
STAGES = ["NEW", "OFFER", "C2:NEW", "WON", "C2:WON", "LOSE", "UNWON", ""]
SOURCES = ["social", " Social ", "SEARCH", "search", "", "mail"]
AMOUNTS = [
    "100",
    "2.5",
    "-3.75",
    "1.234",
    "",
    "on request",
    "12 500,00",
    "5\n",
    "12345678901234567",
]
LAST_NAMES = [
    "anna",
    "ana",
    "Anna ",
    "annna",
    "anno",
    "nna",
    "a",
    "b",
    "аnna",
    "an🚗a",
    "hanna",
    "",
]
LINKS = ["D_1", "D_2", "D_02", "D_99", "L_1", "L_77", "C_1", " D_1", "D_", "DX1", ""]
TIMES = [
    datetime(2023, 6, 10, 12),
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
    datetime(2023, 1, 31, 23, 59, 59),
    datetime(2023, 2, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 11, 2, 30),
    datetime(2023, 5, 11, 12),
    datetime(2023, 5, 27, 12),
    datetime(2023, 6, 3, 12),
    datetime(2023, 6, 10, 11, 59, 59),
    datetime(2023, 6, 10, 3),
]
FETCHED_TIMES = [
    "2023-06-20T10:00:00+06:00",
    "2023-06-10T12:00:00-04:00",
    "2023-06-10T11:59:59",
    "2023-06-30T15:00:00.5Z",
    "2023-06-30T15:00:01+00:00",
    "2023-03-12T02:30:00+03:00",
    "2023-06-21T00:00:00",
]
BAD_TIMES = [
    "",
    None,
    "2023-02-30T00:00:00",
    "2023-06-20",
    "2023-06-20 10:00:00",
    20230620,
    "2023-6-20T10:00:000",
]
BAD_INTEGERS = [
    "",
    None,
    "n/a",
    " 1",
    "1.0",
    1.5,
    True,
    [1],
    "+1",
    "9223372036854775808",
    "-4",
    "007",
    "1\n",
]
ANY_JSON = [
    0,
    0.0,
    12.5,
    12345678.5,
    "0",
    "false",
    " ",
    True,
    False,
    None,
    [],
    {},
    [1, "x"],
    {"z": 1, "a": [None]},
    "[]",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "5",
    '{"error":"INTERNAL"}',
    '{"result":"[]"}',
    '[{"result":[]}]',
    "<html>",
    '{"result":[]}x',
    "{'result':[]}",
    '{"result":[],"total":',
    '{"result":[]}{"result":[]}',
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.last_id = 0

    def next_id(self) -> int:
        self.last_id += self.random.randint(1, 3)
        return self.last_id

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values, null_rate: float = 0.06):
        if self.chance(null_rate):
            return None
        return values[0] if self.chance(0.4) else self.random.choice(values)

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def table(self, make_row, num_rows: int, make_overrides=dict) -> list[dict]:
        """Generate rows, some of which duplicate an earlier row except for the columns from ``make_overrides``."""
        rows = []
        for _ in range(num_rows):
            rows.append(
                (self.random.choice(rows) if rows and self.chance(0.15) else make_row())
                | make_overrides()
            )
        self.random.shuffle(rows)
        return rows

    def loaded(self) -> dict:
        return {
            "ingest_seq": self.next_id(),
            "insert_date": datetime(2023, 6, self.pick([12, 10, 11], 0), 6),
        }

    def deal(self) -> dict:
        return {
            "project_id": self.pick(PROJECTS, 0),
            "id": self.pick(range(1, 40)),
            "stage_id": self.random.choice([*STAGES, None]),
            "opportunity": self.pick(AMOUNTS),
            "lead_id": self.pick(range(1, 70)),
            "date_create": self.pick(TIMES),
            "date_modify": self.pick(TIMES),
            "category_id": self.pick(["0", "2", ""]),
            "utm_source": self.pick(SOURCES),
        }

    def lead(self) -> dict:
        return self.deal() | {
            "id": self.pick(range(1, 60)),
            "title": self.pick(TEXTS),
            "comments": self.random.choice(TEXTS),
            "name": self.pick(["Ivo", " ivo", "Ёж", ""]),
            "last_name": self.random.choice(LAST_NAMES),
            "birthdate": self.pick(
                ["1970-01-01T00:00:00", "1970-01-01T03:00:00", "1980-05-05", ""]
            ),
            "contact_id": self.pick(["1", "2", "3", "4", "5", ""], 0.3),
            "company_id": self.pick(["", "1", "2", "3", "4", "5", "6"], 0.3),
            "status_id": self.pick(["NEW", "CONVERTED", "JUNK"]),
            "assigned_by_id": self.pick([1, 2]),
            "date_closed": self.pick(TIMES, 0.7),
            "utm_campaign": self.pick([" spring", "SPRING", "sale", ""]),
            "utm_term": self.pick(TEXTS),
        }

    def event(self) -> dict:
        return {
            "project_id": self.pick(PROJECTS, 0),
            "id": self.pick(["9", "10", "010", "11", "-1", "x", ""]),
            "type_id": self.pick(["2", "1", "3"]),
            "owner_id": self.pick(["1", "01", "", *map(str, range(2, 12))]),
            "created_time": self.random.choice([*TIMES, None]),
            "category_id": self.pick(["0", "2"]),
            "stage_semantic_id": self.pick(["P", "S", "F", "p"]),
            "stage_id": self.pick(STAGES),
        }

    def task_link(self) -> dict:
        task = {"project_id": self.pick(PROJECTS, 0), "id": self.pick(range(1, 15))}
        return task | {"changeddate": self.pick(TIMES), "ufcrmtask": self.pick(LINKS)}

    def task_change(self) -> dict:
        return {
            "project_id": self.pick(PROJECTS, 0),
            "task_id": self.pick(range(2, 18), 0),
            "created_date": self.random.choice(TIMES),
            "field_name": self.pick(["STATUS", "DEADLINE", "status"]),
            "value_before": self.pick(["", "2"]),
            "value_after": self.pick(["2", "5", "5 "]),
        }

    def ad_account(self) -> dict:
        return {
            "project_name": self.pick(PROJECT_NAMES, 0),
            "platform": self.pick(["social", "search", "search", "radio"], 0),
            "account_id": self.pick([1, 2], 0),
            "source_id": self.pick([1, 1, 2]),
        }

    def ad_day(self) -> dict:
        account = self.ad_account()
        return account | {
            "ad_id": self.pick(range(1, 15)),
            "ad_name": self.pick(TEXTS),
            "campaign_id": self.pick([3, 1, 2]),
            "campaign_name": self.pick(["Spring", "sale ", ""]),
            "date": self.random.choice(
                [None, *(date(2023, 5, 24) + timedelta(day) for day in range(18))]
            ),
            "impressions": self.pick([100, 0, 7]),
            "reach" if account["platform"] == "social" else "engagements": self.pick(
                [5, 6]
            ),
            "clicks": self.pick([0, 1, 3]),
            "spend": self.pick(
                [
                    Decimal(text)
                    for text in ("1", "0", "3", "0.000001", "-2", "90.123456")
                ]
            ),
        }

    def loose_integer(self, values):
        return (
            self.random.choice(BAD_INTEGERS)
            if self.chance(0.06)
            else self.random.choice([int, str])(self.pick(values, 0))
        )

    def loose_time(self):
        return self.random.choice(BAD_TIMES if self.chance(0.06) else FETCHED_TIMES)

    def loose_record(self, record: dict, vary_case: bool = True):
        """Randomly drop keys, change their case or duplicate them, or replace the record with an invalid value."""
        if self.chance(0.05):
            return self.random.choice(
                [None, 5, "text", [record], json.dumps(record), {}]
            )
        fields = {key: value for key, value in record.items() if self.chance(0.96)}
        if vary_case and self.chance(0.15):
            return {key.title(): value for key, value in fields.items()}
        if vary_case and self.chance(0.15):
            return (
                {"iD": "n/a"} | fields
                if self.chance(0.5)
                else fields | {"iD": self.pick(["3"], 0.5)}
            )
        return fields

    def crm_record(self, feed: str):
        make_custom_value = lambda: self.pick(
            ["1", 1, 2, "9", ["2", 1, None], [], "[1]", False]
        )
        record = {
            "ID": self.loose_integer(range(1, 70)),
            "PROJECT_ID": "999",
            self.random.choice(
                ["NAME", "TITLE", "domain", "UPDATED_BY"]
            ): self.random.choice(TEXTS)
            * 5,
            self.random.choice(
                ["LAST_NAME", "UTM_SOURCE", "BIRTHDATE", "TIME_SPENT"]
            ): self.random.choice(ANY_JSON),
        }
        if feed.startswith("fact"):
            record |= {
                "DATE_MODIFY": self.loose_time(),
                "DATE_CREATE": self.loose_time(),
                "STAGE_ID": self.pick(STAGES),
            }
            record |= {
                "LEAD_ID": self.loose_integer([1, 2]),
                "OPPORTUNITY": self.pick([*AMOUNTS, 12345678.5, "1.0E7"]),
            }
            record |= {
                f"UF_CRM_{field_id}": make_custom_value()
                for field_id in self.random.sample([101, 102, 103, 116, 123, 124], 3)
            }
            if self.chance(0.5):
                record["BIRTHDATE"] = self.pick(
                    ["1980-05-05T00:00:00+03:00", ["a list of more than 19 characters"]]
                )
        elif feed.endswith("stage_history"):
            record |= {
                "CREATED_TIME": self.loose_time(),
                "OWNER_ID": self.pick([1, 2]),
                "STAGE_ID": self.pick(STAGES),
            }
        elif feed == "tasks":
            links = self.pick(
                [["D_1", "D_1", "L_2"], [7, None], [], False, '["D_1"]', {"a": 1}]
            )
            record |= {"changedDate": self.loose_time(), "ufCrmTask": links}
        elif feed == "tasks_history":
            timestamps = [
                "10.06.2023 12:00:00",
                "2.3.2023 4:5:6",
                "12.03.2023 02:30:00",
                "31.02.2023 00:00:00",
                "2023-06-10",
                "",
            ]
            value = self.pick(
                [
                    {"from": "", "to": "2"},
                    {"to": 5},
                    {"from": [1], "to": None},
                    "text",
                    {},
                ]
            )
            return self.loose_record(
                {
                    "createdDate": self.pick(timestamps),
                    "value": value,
                    "field": self.pick(["STATUS", 7]),
                },
                False,
            )
        else:
            record |= {
                "ID": self.loose_integer([0, 2]),
                "SORT": self.loose_integer([10]),
                "STATUS_ID": self.pick(STAGES),
            }
            record |= {
                "ENTITY_ID": self.pick(["DEAL_STAGE", "DEAL_STAGE_2", "STATUS"]),
                "NAME": self.random.choice(TEXTS),
            }
            record |= {
                "entityTypeId": self.pick([2, 2, 2, 2**31]),
                "UF_DEPARTMENT": self.pick([[3, "1", None, 3], [None], [], "[1]"]),
            }
        return self.loose_record(record)

    def crm_content(self, feed: str):
        if feed == "dim_custom_fields":
            make_item = lambda: (
                {"ID": self.pick(["1", 2]), "VALUE": self.pick(TEXTS)}
                if self.chance(0.9)
                else None
            )
            make_metadata = lambda: self.pick(
                [
                    {"items": self.some(make_item, 4)},
                    {"items": self.some(make_item, 4)},
                    {},
                    {"items": 3},
                ]
            )
            return {
                f"UF_CRM_{field_id}": make_metadata()
                for field_id in self.random.sample(
                    [101, 102, 103, 116, 123, 124, 300], 5
                )
            }
        records = self.some(lambda: self.crm_record(feed), 9)
        return (
            {"items": records}
            if "stage" in feed
            else {"categories": records} if "categories" in feed else records
        )

    def attempt(self, body: dict) -> dict:
        text = json.dumps(
            body, ensure_ascii=self.chance(0.5), indent=self.random.choice([None, 1])
        )
        if self.chance(0.1):
            text = self.random.choice(
                [*MALFORMED_BODIES, text[:-1], text[: len(text) // 2]]
            )
        status = self.pick([429, 503, 500], 0.3) if self.chance(0.06) else 200
        fetched_at = datetime(2023, 3, 12, 1) + timedelta(
            minutes=5 * self.random.randrange(40)
        )
        return {
            "page_id": self.next_id(),
            "fetched_at": fetched_at,
            "status": status,
            "body": text,
        }

    def crm_request(self, feed: str, num_pages: int) -> list[dict]:
        """Generate a request's pages, with some duplicates and ``next`` offsets that skip, go back or are invalid."""
        start = datetime(2023, 6, self.random.randint(10, 16))
        request = {
            "request_id": self.next_id(),
            "feed": feed,
            "project_id": self.pick(PROJECTS, 0),
        }
        request |= {
            "task_id": self.pick(range(1, 15)),
            "slice_start": self.pick([start]),
            "slice_end": start + timedelta(1),
        }
        pages = []
        for offset in range(num_pages):
            for _ in range(self.pick([1, 1, 2], 0)):
                body = {
                    "result": self.crm_content(feed),
                    "total": self.pick([2, 3, "x"]),
                }
                if offset < num_pages - 1 or self.chance(0.1):
                    bad_offsets = [offset + 2, offset, 99, "x", 1.5]
                    body["next"] = (
                        self.pick(bad_offsets, 0.2) if self.chance(0.15) else offset + 1
                    )
                pages.append(
                    request
                    | self.attempt(body)
                    | {"page_start": -1 if self.chance(0.02) else offset}
                )
        return pages

    def crm_pages(self, feeds: list[str], requests_per_feed: int) -> list[dict]:
        page_counts = [1, 1, 2, 3, 6]
        return [
            page
            for feed in feeds * requests_per_feed
            for page in self.crm_request(feed, self.pick(page_counts, 0))
        ]

    def ad_record(self, platform: str):
        day = self.pick(
            [
                "2023-06-10",
                "2023-06-09",
                "2023-06-11",
                "2023-06-30",
                "2023-07-01",
                "2023-06-31",
                "2023-6-9",
                "",
            ]
        )
        ad = {"id": self.loose_integer(range(1, 20)), "name": self.pick(TEXTS)}
        campaign = {"id": 3, "name": "Spring"}
        counts = {
            "impressions": self.loose_integer([100]),
            "clicks": self.loose_integer([0, 1]),
        }
        if platform == "search":
            metrics = counts | {
                "engagements": 5,
                "cost_micros": self.loose_integer([1000000, 1, 2**63 - 1]),
            }
            segments = self.pick(
                [{"date": day}, {"date": day}, {"date": day}, {}, "2023-06-10"]
            )
            return self.loose_record(
                {
                    "ad_group": ad,
                    "campaign": campaign,
                    "metrics": metrics,
                    "segments": segments,
                },
                False,
            )
        spend = self.pick(
            ["1", "1.0", 3, 0.0005, "0.0000005", "1e3", "5.0E-4", "10000000000000", ""]
        )
        dimensions = {
            "ad_id": ad["id"],
            "ad_name": ad["name"],
            "campaign_id": "3",
            "campaign_name": "Spring",
            "AD_ID": "x",
        }
        return self.loose_record(
            dimensions | counts | {"date_start": day, "reach": "5", "spend": spend},
            False,
        )

    def ad_pages(self, num_requests: int) -> list[dict]:
        pages = []
        for _ in range(num_requests):
            start = self.pick(
                [
                    date(2023, 6, 3),
                    date(2023, 6, 10),
                    date(2023, 6, 11),
                    date(2022, 1, 1),
                ],
                0,
            )
            request = self.ad_account() | {
                "request_id": self.next_id(),
                "slice_start": start,
                "slice_end": start + timedelta(7),
            }
            for _ in range(self.pick([1, 2], 0)):
                records = self.some(
                    lambda: self.ad_record(request["platform"]), 6
                ) * self.pick([1, 2], 0)
                pages.append(
                    request
                    | self.attempt(
                        {
                            (
                                "results" if request["platform"] == "search" else "data"
                            ): records
                        }
                    )
                )
        return pages


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    first_account = {
        "project_id": "1",
        "project_name": PROJECT_NAMES[0],
        "url": "crm.one.example",
        "account_id": 0,
    }
    ad_accounts = [
        {
            "project_name": name,
            "source_name": platform,
            "account_id": account_id,
            "source_id": source_id,
        }
        for name in PROJECT_NAMES[:3]
        for platform in ("Social", "search", "SEARCH", "social ", "radio")
        for account_id, source_id in ((1, 1), (2, 2), (2, None), (3, 1))
    ]
    change_feeds = [
        "fact_deals",
        "fact_leads",
        "deals_stage_history",
        "leads_stage_history",
        "tasks",
        "tasks_history",
    ]
    return {
        "crm_accounts": [
            first_account,
            first_account,
            {
                "project_id": "7",
                "project_name": PROJECT_NAMES[1],
                "exception_tables": " fact_ leads,users,",
                "export_directory": "",
            },
            {
                "project_id": "007",
                "project_name": PROJECT_NAMES[1],
                "start_date": TIMES[0],
                "export_directory": "../a b",
            },
            {"project_id": "2", "project_name": PROJECT_NAMES[2]},
            {
                "project_id": "2",
                "project_name": PROJECT_NAMES[2],
                "url": "crm.two.example",
            },
            {
                "project_id": "new",
                "project_name": "New",
                "start_date": datetime(2023, 6, 28, 15),
                "exception_tables": "FACT_DEALS",
            },
            {
                "project_id": "future",
                "project_name": "Future",
                "start_date": datetime(2023, 7, 10),
            },
            {"project_id": "nameless"},
            {"project_name": "Draft"},
        ],
        "ad_accounts": ad_accounts,
        "crm_pages": generator.crm_pages(change_feeds, 25),
        "dictionary_pages": generator.crm_pages(
            ["dim_status", "dim_deals_categories", "users", "dim_custom_fields"], 30
        ),
        "ad_pages": generator.ad_pages(80),
        "deals_staging": generator.table(generator.deal, 500, generator.loaded),
        "leads_staging": generator.table(generator.lead, 600, generator.loaded),
        "stage_history_staging": generator.table(
            generator.event, 600, generator.loaded
        ),
        "tasks_staging": generator.table(generator.task_link, 200, generator.loaded),
        "task_history_staging": generator.table(generator.task_change, 200),
        "ad_history": generator.table(generator.ad_day, 1200, generator.loaded),
        "ad_history_files": [
            {
                "file_id": file_id,
                "project_name": name,
                "platform": "social",
                "content": "ad_id\n1\n",
            }
            for file_id, name in enumerate(PROJECT_NAMES)
        ],
    }
