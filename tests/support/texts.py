"""Fragments for generating malformed text, and a character-by-character reference record splitter."""

TEXT_FRAGMENTS = ['"', "\n", "\n", "\r", " ", "\ufeff", "a", "é,"]


def split_expected_records(text: str, quoted_line_feeds: bool = True) -> list[str]:
    """Split a file's text into non-blank records, including the header."""
    lines = [""]
    for char in text.removeprefix("\ufeff"):
        if char == "\n" and not (quoted_line_feeds and lines[-1].count('"') % 2):
            lines.append("")
        else:
            lines[-1] += char
    records = (line.removesuffix("\n").removesuffix("\r") for line in lines)
    return [record for record in records if record.strip(" ")]
