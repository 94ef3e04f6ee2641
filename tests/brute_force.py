"""Pure Python reference implementations of the per-value rules, used to verify Spark's results."""

from __future__ import annotations

import json
import re
import unicodedata
from datetime import UTC, datetime

from tests.support import read_table_rows

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}(Z|[+-]\d\d:?[0-5]\d)", re.ASCII
)


def parse_utc_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not _TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed.astimezone(UTC).replace(tzinfo=None)
        if abs(parsed.utcoffset().total_seconds()) <= 18 * 3600
        else None
    )


def is_local_time(value) -> bool:
    return bool(parse_utc_timestamp(value)) and value.endswith("+1100")


def plain(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(char for char in decomposed if unicodedata.combining(char) == 0)


def sanitize_name(text: str) -> str:
    name = "".join(
        char if char.isascii() and char.isalnum() else "_" for char in plain(text)
    )
    return (name if name and not name[0].isdigit() else f"_{name}")[:128]


def walk_json(value, path=()):
    """Yield (path, value) for a JSON value and all its descendants. Array indices in the path are integers."""
    yield path, value
    if isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from walk_json(child, (*path, key))


def replace_nodes(document, replacer):
    """Return a copy of `document`, replacing each node for which `replacer(path, value)` returns `(new_value,)`."""
    result = json.loads(json.dumps(document))
    nodes_by_path = dict(walk_json(result))
    for path, value in walk_json(document):
        if path and (replacement := replacer(path, value)):
            nodes_by_path[path[:-1]][path[-1]] = replacement[0]
    return result


def with_utc_times(document):
    def convert_to_utc(_, value):
        return is_local_time(value) and (
            parse_utc_timestamp(value).isoformat(" ", "microseconds"),
        )

    return replace_nodes(document, convert_to_utc)


def with_null_members(document):
    return replace_nodes(
        document,
        lambda path, value: value == {} and isinstance(path[-1], str) and (None,),
    )


def member(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def read_feed_objects(data_dir: str) -> list[tuple[dict, dict]]:
    """Return (row, parsed payload) for feed rows whose payload is a JSON object, deduplicated by fetch ID."""
    records_by_fetch_id = {}
    for row in read_table_rows(data_dir, "issue_feed"):
        try:
            document = json.loads(row["payload"] or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            records_by_fetch_id[row["fetch_id"]] = row, document
    return list(records_by_fetch_id.values())
