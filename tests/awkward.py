"""Generate small input tables of edge-case values.

All data, including the malformed documents, is synthetic. Attribute numbers are non-contiguous,
ids are sparse and may be negative, and the rows are skewed towards a few hot keys.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmfold.model import HEADERS
from tests.support import get_data_dir

COMPANIES = [
    "Acme",
    "Acme",
    "Acme",
    "Acme ",
    "ACME",
    "A&B",
    "A+B",
    "",
    "\u00a0",
    "工房",
    "___",
    "Z😀",
]
PROVIDERS = ["vexlo", "vexlo", "morqa", "dunik", "Morqa", " dunik\t", "desk", ""]
KINDS = [
    "Atomic",
    "Atomic",
    "Composite",
    " ATOMIC\u2003",
    "composite",
    "Atomic",
    "List",
    "",
    None,
]
URLS = [
    "https://a.example",
    "https://a.example//",
    "https://a.example/feed",
    "HTTP://b.example",
    "//c.example",
    "@@h",
]
NEW_URLS = [
    "https://d.example",
    "https://a.example/rss",
    "https://chirp.example/5",
    "https://e.example",
]
VALUES = [
    *(
        None,
        "",
        " ",
        "\u3000",
        "N/A",
        " not FOUND ",
        "-",
        "NULL",
        "nan",
        "None\u0085",
        "un\u212anown",
    ),
    *(
        ";",
        "; ;",
        "a;b",
        "A; b;c",
        "n/a;x",
        "Direct; Nope; Direct",
        "a, b",
        ",",
        "Lima, Peru; Oslo",
    ),
    *(
        "ab",
        "😀😀",
        "\uffee\uffee",
        "~x",
        "x~ ",
        "\x1fx",
        "\u2003é\u00a0",
        'say "hi"',
        '"',
        '""x',
        "back\\",
        "a|b",
    ),
    *("two\nlines", "crlf\r\nhere", "cr\rhere", "\ufeffmark", "#hash", "long " * 500),
    *(
        "Startup",
        "Private",
        "Private",
        " Private",
        "Profitable",
        "High ; x",
        "Highly",
        "Positive",
        "Fixed only",
    ),
    *(
        "0",
        "-0",
        "5",
        "<5%",
        "12",
        "20",
        "0.2",
        "1.5",
        "100",
        "100.9",
        "-100",
        "101",
        "1,200",
        "1d",
        "1e3",
        "٣",
        "9" * 400,
    ),
    *(
        "60-40",
        "50% / 50%",
        "0:100",
        "070:030",
        "100:0",
        "$2.45 B",
        "-$7M",
        "10-20M",
        "3\u00a0million",
        "∞",
        "Zero",
    ),
    *(
        "1999",
        "1999.5",
        "1799 1800 20250",
        "2025",
        "IPO 2025",
        "planned 2030",
        "Acquired 2025, 2031",
        "2027",
    ),
    *("a@b.c", "A@B.C ", "no mail", "https://pronet.example/in/x", "Ann O'Neil", *URLS),
]
TIMES = [
    "2026-03-08T02:30:00+00:00",
    "2026-01-01T00:00:00.000001-05:30",
    "2026-06-30T23:59:59Z",
    "2026-13-01",
    "soon",
    None,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int, sr_nos: list[int]):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.sr_nos = sr_nos
        self.busy = [
            sr_nos[index] for index in (0, 0, 3, 4, 8, 63, 64, 70, 127, 128, -1)
        ]

    def ids(self, count: int) -> list[int]:
        clustered_ids = (
            self.random.randrange(-3, 9) * 2**22 + self.random.randrange(-2000, 2000)
            for _ in range(count)
        )
        return sorted(set(clustered_ids))

    def time(self) -> datetime:
        start = self.pick(
            [datetime(2026, 1, 31), datetime(2026, 3, 7, 2, 30), datetime(2026, 5, 1)]
        )
        return start + timedelta(
            hours=self.pick([0, 0, 7, 24, 25]),
            microseconds=self.pick([0, 0, 1, 999999]),
        )

    def row(self, sr_no: int | None = None) -> dict:
        attribute_id = sr_no or self.pick(self.busy)
        valid_ids = [str(attribute_id)] * 6 + [f"\u2003{attribute_id:03d} "]
        invalid_ids = (
            []
            if sr_no
            else [
                None,
                "",
                "0",
                "999",
                f"{attribute_id}.0",
                f"+{attribute_id}",
                "٣",
                "1" * 19,
            ]
        )
        labels = {
            name: self.pick(["x"] * 8 + [" y ", " ", None])
            for name in ("category", "parameter", "source")
        }
        return {
            "id": self.pick(valid_ids * 3 + invalid_ids),
            "ac": self.pick(KINDS),
            "value": self.pick(VALUES),
            **labels,
        }

    def some_rows(self) -> list[dict]:
        all_attribute_rows = (
            [self.row(sr_no) for sr_no in self.sr_nos]
            if self.random.random() < 0.4
            else []
        )
        return all_attribute_rows + [
            self.row() for _ in range(self.pick([0, 0, 1, 20]))
        ]

    def file_rows(self) -> list[dict]:
        return [
            {HEADERS[name]: cell for name, cell in row.items() if cell != " "}
            for row in self.some_rows()
        ]

    def spoiled(self, document: dict) -> str:
        text = json.dumps(
            document, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        return self.pick(
            [text] * 12
            + [
                f" {text}\n",
                text[:-1],
                text + "x",
                text + text,
                f"[{text}]",
                "",
                "null",
                "{}",
            ]
        )

    def markdown(self) -> str | None:
        columns = self.random.sample(list(HEADERS), self.pick([6, 6, 5]))
        padding = self.pick(["", " "])

        def format_line(cells) -> str:
            texts = [cell or "" for cell in cells]
            quoted = [
                (
                    '"' + text.replace('"', '""') + '"'
                    if '"' in text or "|" in text
                    else text
                )
                for text in texts
            ]
            prefix = self.pick(["|", "|", "\u2003|", "||"])
            suffix = self.pick(["|", ""])
            return (
                prefix + "|".join(padding + text + padding for text in quoted) + suffix
            )

        lines = [
            "Here | it is",
            format_line(HEADERS[name].upper().replace(" /", "  /") for name in columns),
            format_line([":--"] * 6),
            "|",
        ]
        lines += [
            format_line(row[name] for name in columns) for row in self.some_rows()
        ]
        return self.pick(
            [self.pick(["\n", "\r\n"]).join(lines)] * 8 + [None, "Sorry.", "| only |"]
        )

    def payload(self, company: str, provider: str) -> str:
        document = {
            "company_name": self.pick([company] * 5 + ["Other", None]),
            "provider": provider,
            "generated_at": self.pick(TIMES),
            "row_count": self.pick([3, None]),
            "rows": self.pick([self.file_rows()] * 5 + [None]),
            "validation": {
                "phase": "x",
                "issue_count": self.pick([2, None]),
                "issues": self.pick([[], ["b", "a", "b"]]),
            },
            "error": self.pick([None, None, None, "", "timeout"]),
        }
        return self.spoiled(
            {
                key: value
                for key, value in document.items()
                if self.random.random() < 0.93
            }
        )

    def review(self) -> str | None:
        malformed_elements = [
            7,
            None,
            "text",
            [1],
            {"ID": self.busy[0]},
            {"ID": 2.0},
            {"ID": True},
            json.dumps({"ID": "2"}),
        ]
        text = self.spoiled(
            {
                "rows": self.pick(
                    [self.random.sample(malformed_elements, 4) + self.file_rows()] * 8
                    + ["none"]
                )
            }
        )
        return self.pick(
            [text] * 4 + [f"```json\n{text}\n```\n", f" ````{text}```", None]
        )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir`` using the sample dataset's schemas, and return the directory path."""
    sample_dir = get_data_dir("sf0.001")

    def write_table(table: str, rows: list[dict], add_duplicates: bool = False) -> None:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows + rows[::7] * add_duplicates, schema),
            output_dir / f"{table}.parquet",
        )

    specs = pq.read_table(f"{sample_dir}/attribute_specs.parquet").to_pylist()
    for spec in specs:
        spec["sr_no"] = str(
            10**17 if spec["sr_no"] == str(len(specs)) else int(spec["sr_no"]) * 2
        )
    write_table("attribute_specs", specs)
    generator = _EdgeCaseGenerator(seed, sorted(int(spec["sr_no"]) for spec in specs))
    pick = generator.pick

    edge_case_rules = [
        {
            "family": "list",
            "column_name": "tech_stack",
            "item_separator": "|",
            "pattern": "a|b",
        },
        {
            "family": "list",
            "column_name": "tech_stack",
            "item_separator": "",
            "min_count": 2,
        },
        {"family": "list", "column_name": "tech_stack", "pattern": "a)(b"},
        {"family": "url", "column_name": "net_margin_pct", "pattern": ".*"},
        {"family": "url", "column_name": "name"},
        {"family": "sample", "column_name": "name", "relation": ">=", "bound": 0.0},
        {
            "family": "sample",
            "column_name": "name",
            "relation": "<",
            "bound": float("inf"),
        },
        {
            "family": "custom",
            "column_name": "name",
            "selector": "'",
            "pattern": r"[\w' ]+",
        },
        {
            "family": "namesake",
            "column_name": "name",
            "selector": "É|A",
            "compare_columns": ["name", "tam", "tam"],
        },
        {"family": "namesake", "column_name": "name", "selector": "(", "min_count": 0},
    ]
    rules = pq.read_table(f"{sample_dir}/sheet_rules.parquet").to_pylist()
    write_table(
        "sheet_rules",
        rules
        + [
            {"rule_id": f"odd'{index}", **rule}
            for index, rule in enumerate(edge_case_rules)
        ],
    )

    def random_company_provider() -> dict:
        return {"company_name": pick(COMPANIES), "provider": pick(PROVIDERS)}

    write_table(
        "company_list",
        [
            {"list_no": index, "company_name": name}
            for index, name in enumerate([*COMPANIES, None, "Unseen"])
        ],
    )

    valid_row = {
        "run_id": 3,
        "company_name": "Tidy",
        "provider": "vexlo",
        "generated_at": generator.time(),
    }
    valid_row |= {
        "category": "x",
        "ac": "Atomic",
        "parameter": "x",
        "value": "x",
        "source": "x",
    }
    candidates = [
        {"row_id": 10**12 + index, "id": str(sr_no), **valid_row}
        for index, sr_no in enumerate(generator.sr_nos)
    ]
    run_keys = [
        {"run_id": pick([1, 2]), **random_company_provider()} for _ in range(25)
    ]
    candidates += [
        {
            "row_id": n,
            "generated_at": generator.time(),
            **pick(run_keys),
            **generator.row(),
        }
        for n in generator.ids(1200)
    ]
    write_table("candidate_rows", generator.random.sample(candidates, len(candidates)))

    stages = ["collect", "round1", "round2", "round3", "consolidate"]
    answer_texts = [
        *VALUES,
        *[None, "n/a", "```text\njson 5\n```", "``````", " ```N/A```"] * 10,
    ]
    answers = [
        {
            "answer_id": n,
            "sr_no": str(pick(generator.busy)),
            "stage": pick(stages),
            "answered_at": generator.time(),
        }
        | {"answer": pick(answer_texts), **random_company_provider()}
        for n in generator.ids(3000)
    ]
    write_table("refill_answers", answers, add_duplicates=True)

    errors = [None] * 6 + ["", "timeout"]
    responses = [
        {
            "response_id": n,
            "received_at": generator.time(),
            "body": generator.markdown(),
            "error": pick(errors),
            **random_company_provider(),
        }
        for n in generator.ids(70)
    ]
    write_table("provider_responses", responses, add_duplicates=True)

    files = []
    for file_id in generator.ids(70):
        company, provider = random_company_provider().values()
        name = "".join(
            c if c.isalnum() else "_" for c in f"{company}__{provider}"
        ).strip("_")
        file_metadata = {
            "file_id": file_id,
            "path": f"provider_json/{name}.json",
            "written_at": generator.time(),
        }
        files.append({**file_metadata, "content": generator.payload(company, provider)})
    write_table("payload_files", files, add_duplicates=True)

    reviews = [
        {
            "review_id": n,
            "company_name": pick(COMPANIES),
            "received_at": generator.time(),
            "body": generator.review(),
        }
        for n in generator.ids(40)
    ]
    write_table("review_responses", reviews, add_duplicates=True)

    export_rows = [
        {"company_name": name, **row}
        for name in [*COMPANIES, None]
        for row in generator.some_rows()
    ]
    export_rows += [
        {"company_name": " Whole", **generator.row(sr_no)}
        for sr_no in generator.sr_nos + generator.busy
    ]
    export_rows += [
        {"company_name": "Extra", "id": str(1001 + 2 * n)} for n in range(12)
    ] + [{"company_name": "No id"}]
    generator.random.shuffle(export_rows)
    write_table(
        "export_rows",
        [{"line_no": 7 * index - 50, **row} for index, row in enumerate(export_rows)][
            ::-1
        ],
    )

    columns = pq.read_schema(f"{sample_dir}/company_sheet.parquet").names[3:]
    records = [{name: pick(VALUES) for name in columns} for _ in range(60)]
    records += [
        record | {"nature_of_company": "Subsidiary", "recent_news": "2025"}
        for record in records[:25]
    ]
    records += [
        {},
        {},
        {"name": ""},
        {"exit_strategy_history": "IPO 2025"},
        records[0],
        records[0] | {columns[-1]: "x"},
    ]
    row_metadata = (
        {
            "row_no": 3 * index,
            "company_id": pick(range(-5, 45)),
            "exported_at": generator.time(),
        }
        for index in range(999)
    )
    write_table(
        "company_sheet",
        [metadata | record for record, metadata in zip(records, row_metadata)],
    )

    for table, urls in (
        ("url_probes", [*URLS, "https://chirp.example/h"]),
        ("extra_probes", [URLS[0], *NEW_URLS[:3]]),
    ):
        probes = [
            {"probe_id": n, "url": pick(urls), "probed_at": generator.time()}
            | {
                "status": pick([200, 200, 200, 404, 500, None]),
                "final_url": pick([*URLS[:2], "", None]),
            }
            | {
                "body": pick([None, "", "Please LOGIN"]),
                "error": pick([None, None, "", "network"]),
            }
            for n in generator.ids(25)
        ]
        write_table(table, probes, add_duplicates=True)
    extra_urls = [*URLS, *NEW_URLS, f" {NEW_URLS[0]} ", "NULL", None]
    write_table(
        "sheet_extras",
        [
            {
                "row_no": 2 * index,
                "registry_url": pick(extra_urls),
                "press_kit_url": pick(extra_urls),
            }
            for index in range(150)
        ],
    )
    write_table(
        "rule_cases", pq.read_table(f"{sample_dir}/rule_cases.parquet").to_pylist()
    )
    write_table("input_files", [])
    return str(output_dir)
