"""Chat template of the form ``<turn>role<text>content</turn>``, with reversible escaping.

Control strings in a role or text are escaped by inserting a backslash after the ``<``, as are
sequences that already look escaped. All other text, including backslashes, is left unchanged.
"""

import re
from collections.abc import Iterable

TURN_START, TEXT_START, TURN_END = CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")

_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(rf"<(?=\\*(?:{_CONTROL_SUFFIX_PATTERN}))")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?=\\*(?:{_CONTROL_SUFFIX_PATTERN}))")
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)

# A (role, text) pair.
Turn = tuple[str, str]


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def render(turns: Iterable[Turn]) -> str:
    return "".join(
        f"{TURN_START}{escape(role)}{TEXT_START}{escape(text)}{TURN_END}"
        for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
