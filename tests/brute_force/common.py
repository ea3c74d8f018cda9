import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import count

MISSING_TOKENS = {None, "", "#N/A N/A"} | set(
    "NA N/A n/a <NA> #NA #N/A NULL null None NaN nan -NaN -nan".split()
    + "1.#IND -1.#IND 1.#QNAN -1.#QNAN".split()
)
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]{1,18}",
    "double": DECIMAL_PATTERN,
    "boolean": "(?i)true|false",
}


def is_full_match(pattern, text):
    return text is not None and re.fullmatch(pattern, text) is not None


def whole(text):
    return (
        int(text)
        if is_full_match("[+-]?[0-9]+", text) and abs(int(text)) < 2**63
        else None
    )


def parse_decimal(text):
    return float(text) if is_full_match(DECIMAL_PATTERN, text) else None


def parse_leading_int(text):
    match = re.match("[0-9]+", text or "")
    return int(match[0]) if match else None


def parse_date(text, pattern="[0-9]{4}-[0-9]{2}-[0-9]{2}", date_format="%Y-%m-%d"):
    try:
        return (
            datetime.strptime(text, date_format).date()
            if is_full_match(pattern, text)
            else None
        )
    except ValueError:
        return None


def strip_thousands_separators(text):
    return (
        text.replace(",", "")
        if is_full_match(r"[+-]?[0-9]+(,[0-9]+)*([.][0-9]*)?", text)
        else text
    )


def suffix_duplicates(names):
    seen, result = Counter(), []
    for name in names:
        result.append(f"{name}.{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return result


def make_names_unique(names):
    names, result = list(names), []
    for name in names:
        unused_names = (
            f"{name}.{n}" for n in count(1) if f"{name}.{n}" not in names + result
        )
        result.append(next(unused_names) if name in result else name)
    return result


def is_repeated_header(names, cells):
    header_matches = [
        not cell.isdigit() and f"_{cell}_" in f"_{re.sub(r'[.][0-9]+$', '', name)}_"
        for name, cell in zip(names, cells)
        if cell is not None
    ]
    return 2 * sum(header_matches) > len(header_matches)


def index_cells_by_name(names, cells):
    """Map each column name to its leftmost cell; missing columns default to None."""
    return defaultdict(lambda: None, reversed(list(zip(names, cells))))


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_latest_per_key(rows, key, order_by):
    """Return the latest row for each key, skipping keys that contain a null."""
    return {key(row): row for row in sorted(rows, key=order_by) if None not in key(row)}


def infer_column_type(name, values):
    for dtype, pattern in TYPE_PATTERNS.items():
        if (
            values
            and name != "team_id"
            and all(is_full_match(pattern, value) for value in values)
        ):
            return dtype
    return "string"


def build_typed_rows(keyed_rows):
    """Union (key, cells by name) pairs into typed rows. Each key ends with the header flag."""
    converters = dict(
        bigint=int, double=float, boolean=lambda v: v.lower() == "true", string=str
    )
    schema = dict.fromkeys(name for _, cells in keyed_rows for name in cells)
    for name in schema:
        values = {cells.get(name) for key, cells in keyed_rows if not key[-1]} - {None}
        schema[name] = infer_column_type(name, values)

    def try_cast(text, dtype):
        return (
            converters[dtype](text)
            if is_full_match(TYPE_PATTERNS.get(dtype, "(?s).*"), text)
            else None
        )

    return [
        (*key, *(try_cast(cells.get(name), dtype) for name, dtype in schema.items()))
        for key, cells in keyed_rows
    ]


def get_latest_matches(tables):
    return get_latest_per_key(
        tables.match_logs,
        lambda r: (r.team_id, parse_date(r.match_date)),
        lambda r: (r.saved_at, r.row_id),
    )


def is_player(name):
    return name not in (None, "Player", "Squad Total", "Opponent Total")


def get_latest_players(tables):
    rows = [row for row in tables.player_seasons if is_player(row.player)]
    return get_latest_per_key(
        rows,
        lambda r: (r.season, r.team_id, r.player),
        lambda r: (r.saved_at, r.row_id),
    )


def get_latest_injuries(tables):
    return get_latest_per_key(
        tables.injuries,
        lambda r: (r.club, r.player, r.injured_on),
        lambda r: (r.reported_at, r.report_id),
    )


def get_injury_duration(injury):
    has_valid_return = (
        injury.returned_on
        and injury.injured_on <= injury.returned_on <= parse_date("2025-06-30")
    )
    return (injury.returned_on - injury.injured_on).days if has_valid_return else None
