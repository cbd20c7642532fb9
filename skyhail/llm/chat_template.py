"""A reversible chat template, implemented as column expressions.

A turn consists of ``<s>``, the role, a newline, the text and ``</s>``. Control strings in roles and
texts have their first character escaped as an HTML entity, so no message can inject a turn
boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
)

TURN_START, TURN_END = "<s>", "</s>"

# Escape the ampersand first, since the other replacements introduce ampersands. Instruction markers
# have no meaning here, but they do in common chat templates that may be applied downstream.
TEXT_ESCAPES = {
    "&": "&amp;",
    TURN_START: "&lt;s>",
    TURN_END: "&lt;/s>",
    "[INST]": "&#91;INST]",
    "[/INST]": "&#91;/INST]",
}
ROLE_ESCAPES = TEXT_ESCAPES | {"\n": "&#10;"}


def escape(value: Column, escapes: dict[str, str] = TEXT_ESCAPES) -> Column:
    """Escape the control strings in ``value``."""
    for raw, escaped in escapes.items():
        value = replace(value, lit(raw), lit(escaped))
    return value


def unescape(value: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    for raw, escaped in reversed(ROLE_ESCAPES.items()):
        value = replace(value, lit(escaped), lit(raw))
    return value


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role, text = (unescape(split(turn, "\n", 2)[index]) for index in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    turns = regexp_extract_all(formatted, lit(f"(?s){TURN_START}(.*?){TURN_END}"))
    return transform(turns, parse_turn)
