"""Build flat, unique column names from table and file headers.

In a compressed grid, a slot represents a range of columns and is named after the first. The other
names are derived by incrementing its counter: 'Unnamed: 9', 'Unnamed: 10', or 'Gls.8', 'Gls.9'.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from touchline.functions.binding import let, let_sql
from touchline.functions.layout import slot_width

_WHOLE_NUMBER_PATTERN = "(?:0|[1-9][0-9]{0,14})"
_COUNTER_PATTERN = rf"r'(?<=Unnamed: ){_WHOLE_NUMBER_PATTERN}(?![0-9])|(?<![^.]){_WHOLE_NUMBER_PATTERN}\z'"


def suffix_duplicate_names(names: Column, avoid_clashes: bool = False) -> Column:
    """Add numeric suffixes to duplicate names: Gls, Gls, Gls becomes Gls, Gls.1, Gls.2.

    With `avoid_clashes`, a suffix is skipped if it would collide with an existing column name.
    Duplicates are grouped by sorting, which scales to very wide headers.
    """

    def deduplicate(raw: Column) -> Column:
        ordered = sort_array(
            transform(raw, lambda name, idx: _make_pair_struct(name, "name", idx, "at"))
        )
        reserved = F.filter(raw, lambda name: name.contains(".") & lit(avoid_clashes))
        renamed = let(
            ordered,
            lambda ordered: let(
                reserved, lambda reserved: _apply_suffixes(ordered, reserved)
            ),
        )
        return when(size(array_distinct(raw)) < size(raw), renamed).otherwise(raw)

    return let(names, deduplicate)


def _make_pair_struct(
    first: Column, first_name: str, second: Column, second_name: str
) -> Column:
    return struct(first.alias(first_name), second.alias(second_name))


def _apply_suffixes(ordered: Column, reserved: Column) -> Column:
    """Suffix each group of duplicate names in `ordered`, then restore the original order."""

    def rename_group(start: Column, end: Column) -> Column:
        name = ordered[start]["name"]
        length = coalesce(end, size(ordered)) - start
        suffixes = sequence(lit(1), length + size(reserved))
        available = array_except(
            transform(suffixes, lambda n: concat_ws(".", name, n)), reserved
        )
        return F.slice(array_prepend(available, name), 1, length)

    def rename_groups(group_starts: Column) -> Column:
        return flatten(
            zip_with(
                group_starts, F.slice(group_starts, 2, size(group_starts)), rename_group
            )
        )

    group_starts = F.filter(
        sequence(lit(0), size(ordered) - 1),
        lambda idx: ~get(ordered, idx - 1)["name"].eqNullSafe(ordered[idx]["name"]),
    )
    renamed = let(group_starts, rename_groups)
    indexed = zip_with(
        ordered["at"],
        renamed,
        lambda idx, name: _make_pair_struct(idx, "at", name, "new"),
    )
    return sort_array(indexed)["new"]


def name_or_placeholder(name: Column, position: Column) -> Column:
    """Replace a blank header name with a positional placeholder, such as 'Unnamed: 3'."""
    return when(name != "", name).otherwise(
        concat(lit("Unnamed: "), position.cast("string"))
    )


def join_levels(levels: Column) -> Column:
    """Join a column's header levels with '_' and strip outer '_'. A single level is unchanged."""
    joined = coalesce(array_join(levels, "_", ""), lit(""))
    return when(size(levels) > 1, btrim(joined, lit("_"))).otherwise(joined)


def flatten_header_names(header: Column | str) -> Column:
    """Flatten each column's header levels (top level first) into a name, suffixing duplicates."""
    return suffix_duplicate_names(transform(header, join_levels))


def build_slot_names(levels: str, edges: str, drop_placeholders: str = "false") -> str:
    """Build SQL that names each slot by joining its header `levels`, with placeholders for blanks.

    A blank level yields a name like 'Unnamed: 0_level_0_Player', or just 'Player' when the SQL
    condition `drop_placeholders` is true. A slot with no levels is named by its column index.
    """
    texts = f"transform({levels}, level -> coalesce(get(level, slot), ''))"
    filled = """transform(texts,
        (text, level) -> if(text != '', text, concat('Unnamed: ', edge, '_level_', level)))"""
    name = let_sql(
        f"""CASE size(texts) WHEN 0 THEN string(edge)
            WHEN 1 THEN if(texts[0] != '', texts[0], concat('Unnamed: ', edge))
            ELSE btrim(array_join({filled}, '_'), '_') END""",
        texts=f"filter({texts}, text -> text != '' OR NOT {drop_placeholders})",
    )
    return f"transform(slice({edges}, 1, size({edges}) - 1), (edge, slot) -> {name})"


# Cached because building this expression takes about a thousand JVM calls.
@cache
def number_slots(names: str, edges: str) -> Column:
    """Make the names from `build_slot_names` unique.

    Each suffix accounts for all columns in earlier slots with the same name.
    """
    slot_struct = f"named_struct('name', name, 'slot', slot, 'surplus', {slot_width('slot', edges)} - 1)"
    wide_slots = expr(
        f"filter(transform({names}, (name, slot) -> {slot_struct}), fold -> fold.surplus > 0)"
    )

    def shift_suffixes(acc: Column, wide_slot: Column) -> Column:
        def shift_suffix(name: Column, slot: Column) -> Column:
            suffix = substring_index(name, ".", -1).cast("int") + wide_slot["surplus"]
            needs_shift = (slot > wide_slot["slot"]) & (
                col(names)[slot] == wide_slot["name"]
            )
            return when(
                needs_shift, concat_ws(".", wide_slot["name"], suffix)
            ).otherwise(name)

        return transform(acc, shift_suffix)

    return aggregate(
        wide_slots,
        suffix_duplicate_names(col(names), avoid_clashes=True),
        shift_suffixes,
    )


def extract_name_counter(name: str) -> str:
    """Build SQL that extracts the numeric counter from a column name, defaulting to 0."""
    return f"coalesce(try_cast(regexp_extract({name}, {_COUNTER_PATTERN}, 0) AS bigint), 0)"


def split_name_on_counter(name: str) -> str:
    """Build SQL that splits a name on its counter. All columns in a slot share these parts."""
    parts = f"split({name}, {_COUNTER_PATTERN})"
    return f"if(array_join({parts}, string({extract_name_counter(name)})) = {name}, {parts}, array({name}))"


def increment_name_counter(name: str, offset: str) -> str:
    """Build SQL for the name `offset` columns after `name` in the same slot."""
    incremented = f"array_join({split_name_on_counter(name)}, string({extract_name_counter(name)} + {offset}))"
    return f"if({offset} = 0, {name}, {incremented})"


def expand_column_names(limit: int = 2**31 - 1) -> Column:
    """Expand a grid's slot names into an array of its first `limit` column names."""
    slot_columns = let_sql(
        f"""transform(sequence(0, least({slot_width("slot")}, {limit}) - 1),
            step -> array_join(parts, string(first_number + step)))""",
        parts=split_name_on_counter("name"),
        first_number=extract_name_counter("name"),
    )
    expanded = (
        f"flatten(transform(slice(names, 1, {limit}), (name, slot) -> {slot_columns}))"
    )
    return expr(f"slice(if(edges IS NULL, names, {expanded}), 1, {limit})")


def extract_last_levels(names: Column | str) -> Column:
    """Extract the last level of each flat name: 'Performance_Gls' and 'Gls' both give 'Gls'."""
    return transform(names, lambda name: substring_index(name, "_", -1))
