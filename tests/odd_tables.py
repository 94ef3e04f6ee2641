"""A small edge-case dataset covering every table. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

at = datetime.fromisoformat

LATE = "2024-06-10T10:00:00.000+1100"
EARLY = "2024-02-01T10:00:00.000+1100"


def issue(key, type_name="Anomalie", updated=LATE, envelope=(), **fields) -> dict:
    fields = {
        "issuetype": {"name": type_name},
        "updated": updated,
        "status": {"name": "Ouvert"},
        **fields,
    }
    history = {
        "id": "9",
        "created": EARLY,
        "items": [{"field": "status", "toString": "x"}],
    }
    changelog = {"total": 1, "histories": [history]}
    return {
        "id": "7",
        "key": key,
        "fields": fields,
        "changelog": changelog,
        **dict(envelope),
    }


_RECORDS = [
    issue("A-1", updated=EARLY, summary="first", customfield_10010=None),
    issue("A-1", "Tâche", summary="moved", customfield_10010={"name": "u"}),
    issue(
        "A-1",
        "Sous-tâche",
        "2024-06-09T23:00:00.0Z",
        summary="same instant, landed later",
        customfield_10010="u",
    ),
    issue("A-2", updated=EARLY),
    issue("A-2", "Épopée"),
    issue("A-3", "anomalie"),
    issue("A-4", None),
    issue("A-5", updated="2024-03-10T13:30:00.000+1100"),
    issue(
        "A-6",
        updated="2024-03-10T13:30:30.5+1100",
        summary=12,
        status="plain text",
        duedate=20240101,
    ),
    issue(
        "A-7",
        status={"name": 5},
        labels="one",
        customfield_10001="12",
        customfield_10008="true",
    ),
    issue(
        "A-8",
        status={"Name": "other case"},
        labels=["a", None, ""],
        customfield_10001=2.5,
        customfield_10008=False,
    ),
    issue(
        "A-9", customfield_10006="kept?", customfield_10007=None, customfield_10002=17
    ),
    issue(
        "A-10",
        customfield_10007=None,
        customfield_10006="kept",
        customfield_10002="2024-03-01T10:59:59.5+1100",
    ),
    issue(
        "A-11",
        customfield_10011="upper",
        customfield_10012=None,
        customfield_10002="2024-02-30T08:30:00.123+1100",
    ),
    issue(
        "A-12",
        id=None,
        changelog="shadowed",
        customfield_10002="2024-01-01T08:30:00.123-03:30",
        created=EARLY,
    ),
    issue(
        "A-13",
        customfield_10004={"child": {}},
        customfield_10009=[{}, {"meta": {}}],
        timetracking={},
        created="x",
    ),
    issue(
        "A-14",
        customfield_10005=[["a"], [], [[True, None], 2.5], {"b": 1, "a": [2]}],
        description='":{} \\"{}',
    ),
    issue(
        "A-15",
        envelope={"changelog": {}},
        priority={"name": "Haute"},
        PRIORITE="shouted",
        **{"odd.name `x`": 1, "": 0},
    ),
    issue(
        "A-16",
        envelope={"changelog": {"histories": "none"}},
        timetracking={"timeSpentSeconds": 60},
    ),
    issue(
        "A-17",
        timetracking={"timeSpentSeconds": 1.5},
        customfield_10004={"child": {"value": "é🚧"}},
        summary="",
    ),
    issue("", summary=" "),
    issue("A-18", updated="2024-06-10T10:00:00+1100"),
    issue("A-19", updated=LATE + "\n"),
    issue("A-20", updated=None),
    issue(21),
    {"key": "A-22"},
    {"key": "A-23", "fields": [1]},
    {"fields": {"jira": "from fields"}},
    {"errorMessages": ["gone"], "errors": {}},
    {},
    [issue("A-24")],
]
_PAYLOADS = [
    *(
        json.dumps(record, ensure_ascii=n % 2 == 0, indent=None if n % 3 else 1)
        for n, record in enumerate(_RECORDS)
    ),
    json.dumps(issue("A-25", customfield_10002=LATE)).replace("+", "\\u002B"),
    json.dumps(issue("A-26"))[:-1],
    json.dumps(issue("A-27")) + " trailing",
    "<html>busy</html>",
    " ",
    "",
    None,
]
_FEED = [
    *(("A", payload) for payload in _PAYLOADS),
    *(
        (project, json.dumps(issue("A-1", updated=EARLY)))
        for project in ("no/times", "", "007", "UNKNOWN")
    ),
]
_FEED_ROWS = [
    {
        "fetch_id": n,
        "project_key": project,
        "fetched_at": at("2024-02-20") + timedelta(days=5 * n),
        "payload": payload,
    }
    for n, (project, payload) in enumerate(_FEED)
]


def _body(issues, total=3) -> str:
    return json.dumps({"startAt": 0, "total": total, "issues": issues})


_PAGES = [
    (1, 0, _body([issue("A-1", updated=LATE), issue("ONLY-ON-RETRIED")])),
    (1, 0, _body([issue("A-1", updated=EARLY), issue("A-2"), issue("A-2", "Tâche")])),
    (1, 0, "<html>busy</html>"),
    (
        1,
        100,
        _body(
            [issue("A-3"), None, 5, json.dumps(issue("IN-A-STRING")), [issue("NESTED")]]
        ),
    ),
    (1, 200, _body([])),
    (1, 200, _body([issue("AT-THE-END")])),
    (1, 300, _body([issue("PAST-THE-END")])),
    (2, 0, _body(_RECORDS, total="many")),
    (3, 0, None),
    (3, 100, json.dumps({"total": 9, "issues": {}})),
    (3, 200, _body([issue("CUT-OFF")])[:-2]),
    (4, 0, _body([], total=0)),
]


def _make_history(created, *changes):
    items = [
        change and {"field": change[0], "fromstring": change[1]} for change in changes
    ]
    return {"created": created and at(created), "items": items or None}


def _links(*keys):
    return [key and {"outwardissue": {"key": key}} for key in keys]


_HISTORIES = [
    _make_history("2024-01-05", ("status", "En cours"), None, ("status", "Fermé")),
    _make_history("2024-01-02", ("priority", "Basse"), ("status", "Ouvert")),
    _make_history("2024-01-09", ("status", "Ouvert")),
    _make_history("2024-01-10", ("status", None)),
    _make_history(None, ("status", "Jamais")),
    _make_history("2024-01-11"),
    None,
]
_STORED = [
    {
        "jira": "A-1",
        "mise_a_jour": at("2024-01-31 23:00"),
        "changelog": {"histories": _HISTORIES},
    },
    {"jira": "A-1", "type_name": "Tâche", "liens": _links("A-2", "GONE", None)},
    {
        "jira": "A-2",
        "mise_a_jour": at("2024-01-31 23:00"),
        "parent": {"key": "A-1"},
        "resolue": at("2023-12-01"),
    },
    {
        "jira": "A-2",
        "mise_a_jour": at("2024-01-31 23:00"),
        "parent": {"key": "A-5"},
        "resolue": at("2024-01-04 13:00"),
    },
    {
        "jira": "A-5",
        "mise_a_jour": at("2024-03-10 02:30:20"),
        "creation": None,
        "changelog": {"histories": _HISTORIES},
    },
    {
        "jira": "A-6",
        "mise_a_jour": at("2024-03-10 02:30:30.5"),
        "parent": {"key": "A-6"},
        "etat": {"name": "Fermé"},
    },
    {
        "jira": "A-7",
        "parent": {"key": "A-6"},
        "creation": at("2024-01-03"),
        "changelog": {"histories": _HISTORIES},
    },
    {
        "jira": "DELETED",
        "type_name": "Retiré",
        "parent": {"key": "GONE"},
        "liens": _links("GONE", "DELETED"),
    },
    {
        "jira": None,
        "intitule": "Cœur ﬁn m²\u00a0e\u0301 뷁 कुंज़ो",
        "liens": _links("A-5", "A-6"),
    },
    {"jira": None, "intitule": ""},
    {"jira": "B-1", "project_key": "no/times", "liens": _links("A-2")},
    {"jira": "A-1", "project_key": "", "mise_a_jour": at("2024-01-01")},
    {"jira": "C-1", "project_key": "NO-FEED"},
]

_TABLES = [
    *(
        ("civic", "postgresql", "registry", name, "VIEW", 0)
        for name in ("offices", "Permits", "permits_prior")
    ),
    ("civic", "postgresql", "registry", "permits", "BASE TABLE", 9_437_185),
    *(
        ("treasury", "oracle", "REGISTRY", name, "BASE TABLE", None)
        for name in ("FEE_ENTRIES", "LOST", "PERMITS")
    ),
    ("treasury", "oracle", "REGISTRY", "OFFICES", "VIEW", 1),
    ("x", "other", 'a"b', 'c."d', "FOREIGN", 2**63 - 1),
    ("x", "other", "s", "audit_trail", "BASE TABLE", -5),
    ("x", "other", "s", "Audit_Trail", "BASE TABLE", 9_437_184),
]
_COLUMNS = [
    (0, "source", "ID", "decimal(3,0)", True, 1),
    (0, "source", "id", "string", True, 1),
    (0, "source", "Coût (€)", "DECIMAL", False, 0),
    (0, "target", "id", "float", False, 5),
    (0, "target", "Cout (€)", "string", True, None),
    (1, "source", "", "int", True, 2),
    (1, "target", "", "bigint", True, None),
    (1, "backup", "other", "int", True, None),
    (2, "source", "1" * 130, "int", True, 99),
    (3, "source", "a", "int", True, 4),
    (4, "source", "a", "int", True, 3),
    (5, "source", "a", "int", True, 4),
    (5, "source", "b", "int", True, 0),
    (6, "target", "a", "int", True, None),
    (99, "source", "a", "int", True, 2),
]

_BEFORE = at("2024-03-01")
_AFTER = at("2024-03-02")
_ATTEMPTS = [
    {"source_rows": 10, "modified_polls": [_AFTER], "upload_seconds": 2.0},
    {
        "source_rows": 0,
        "modified_before": _BEFORE,
        "modified_polls": [None, _BEFORE, _AFTER],
        "upload_seconds": 0.0,
    },
    {
        "source_rows": 2**62,
        "modified_before": _BEFORE,
        "modified_polls": [_BEFORE] * 3 + [_AFTER],
    },
    {"source_rows": None, "modified_polls": [], "upload_seconds": float("nan")},
    {
        "source_rows": 2**61,
        "modified_polls": None,
        "table_id": 99,
        "upload_seconds": float("inf"),
    },
    {
        "source_rows": 5,
        "write_mode": "append",
        "error_text": "",
        "started_at": at("2024-06-01"),
    },
    {
        "source_rows": 5,
        "write_mode": "ignore",
        "run_id": 2,
        "table_id": 1,
        "size_bytes": -1,
    },
    {
        "source_rows": 11,
        "write_mode": "append",
        "run_id": 2,
        "table_id": 1,
        "started_at": at("2024-05-25"),
    },
]
_ATTEMPT = {
    "run_id": 1,
    "table_id": 0,
    "write_mode": "overwrite",
    "staged": False,
    "started_at": _BEFORE,
}
_LOG_ROWS = [
    {**_ATTEMPT, "attempt_id": n, **attempt} for n, attempt in enumerate(_ATTEMPTS)
]

_CENT, _APRIL = Decimal("0.01"), at("2024-04-01")

ROWS = {
    "issue_feed": _FEED_ROWS + _FEED_ROWS[::4],
    "search_pages": [
        {
            "page_id": n,
            "scan_id": scan_id,
            "project_key": "A",
            "start_at": offset,
            "max_results": 100,
            "body": body,
        }
        | {"fetched_at": _BEFORE}
        for n, (scan_id, offset, body) in enumerate(_PAGES)
    ],
    "issue_types": [
        {"project_key": project, "name": name, "subtask": name == "Sous-tâche"}
        for project in ("A", "no/times", "", "007", "IDLE")
        for name in ("Anomalie", "Tâche", "TACHE", "Sous-tâche", "Épopée")
    ],
    "stored_issues": [
        {
            "row_id": n,
            "project_key": "A",
            "type_name": "Anomalie",
            "creation": at("2024-01-01"),
            **row,
        }
        for n, row in enumerate(_STORED)
    ],
    "source_tables": [
        dict(
            zip(
                "source_name dialect table_schema table_name table_type size_bytes".split(),
                row,
            ),
            table_id=n,
        )
        for n, row in enumerate(_TABLES)
    ],
    "catalog_columns": [
        dict(
            zip(
                "table_id side column_name data_type is_nullable ref_table_id".split(),
                row,
            ),
            ordinal=n,
        )
        for n, row in enumerate(_COLUMNS, start=1)
    ],
    "copy_log": _LOG_ROWS + _LOG_ROWS[:2],
    "permits_prior": [
        {
            "permit_id": 1,
            "attrs": [("a", "1"), ("b", None)],
            "changed_at": at("2024-03-10 02:30:30"),
            "desk_code": "d",
        },
        {
            "permit_id": 2,
            "holder": "x",
            "seal": b"",
            "instalments": [_CENT, None],
            "attrs": [],
        },
        {"permit_id": 3, "fee": Decimal("499999.99")},
        {"permit_id": 4},
    ],
    "permits": [
        {
            "permit_id": 1,
            "attrs": [("b", None), ("a", "1")],
            "changed_at": at("2024-03-10 02:30:30"),
            "channel": "c",
        },
        {
            "permit_id": 2,
            "holder": "x ",
            "instalments": [None, _CENT],
            "changed_at": at("2024-03-10 02:30"),
        },
        {
            "permit_id": 3,
            "fee": Decimal("499999.98"),
            "office_id": 9,
            "urgent": True,
            "seal": b"\x00\xff",
            "attrs": [],
        },
        {
            "permit_id": 2**63 - 1,
            "plot_area": Decimal("-0.000001"),
            "changed_at": at("2024-07-01"),
            "office_id": 1,
        },
        {
            "permit_id": 2**63 - 2,
            "plot_area": Decimal("999999999999.999999"),
            "filed_on": date(2024, 2, 29),
        },
    ],
    "fee_entries": [
        {
            "entry_id": 1,
            "receipt_no": Decimal(16777216),
            "office_id": 1,
            "booked_at": at("2024-03-31 23:59:59"),
        },
        {
            "entry_id": 2,
            "receipt_no": Decimal(2**24 + 1),
            "office_id": 1,
            "booked_at": _APRIL,
            "amount": -_CENT,
        },
        {
            "entry_id": 3,
            "receipt_no": Decimal(16777217),
            "office_id": 7,
            "booked_at": at("2024-05-01"),
            "permit_id": 4,
        },
        {
            "entry_id": 4,
            "receipt_no": Decimal(2**59),
            "tax_rate": Decimal(2**90),
            "permit_id": 4,
            "paid_by": "  ",
        },
        {
            "entry_id": 5,
            "tax_rate": Decimal("0.0004882813"),
            "amount": Decimal("262144.13"),
            "voucher": b"",
        },
    ],
    "offices": [{"office_id": 1}, {"office_id": 2, "office_name": ""}],
}


def write(output_dir: Path, rows_by_table: dict[str, list[dict]], like: Path) -> str:
    """Write each table as Parquet using its schema from the `like` directory, and copy `tracker_fields` unchanged."""
    for name, records in rows_by_table.items():
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(like / "tracker_fields.parquet"),
        output_dir / "tracker_fields.parquet",
    )
    return str(output_dir)
