"""String decoding, escaping and formatting."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, try_validate_utf8

from gridflow.functions.evaluation import ColumnOrName, as_column

# Replace ampersands first to avoid double-escaping the other entities.
_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(payload).cast("string"))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def format_template(template: str, **fields: ColumnOrName) -> Column:
    """Substitute columns for a template's ``{name}`` placeholders. Several times faster than ``format_string``."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts += [lit(literal), fields[name]] if name else [lit(literal)]
    return concat(*parts)


def html_text(text: ColumnOrName) -> Column:
    """Escape text for use between HTML tags. Null becomes an empty string."""
    escaped = null_to_empty(text)
    for character, entity in _HTML_ESCAPES:
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
