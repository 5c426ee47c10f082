"""Strict reading of JSON text.

Spark's JSON parser stops after the first value, so text with anything behind it
(``[1] x``, ``{} {}``, ``[1]]``) would pass as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands behind a document while it is parsed, and in no document itself.
END = "end of document 5f0e6c1b"

# The text is parsed once, as the first element of an array: only one whole document lets the
# end follow it.
_WHOLE_SQL = f"""element_at(transform(
    array(try_parse_json(concat('[', body, ',"{END}"]'))),
    v -> CASE WHEN try_variant_get(v, '$[1]', 'string') = '{END}' THEN %s END), 1)"""

# The column ``body`` as VARIANT if it is exactly one JSON document, else NULL.
JSON_DOCUMENT_SQL = _WHOLE_SQL % "try_variant_get(v, '$[0]', 'variant')"


def json_document() -> Column:
    """The column ``body`` as VARIANT; NULL unless it is exactly one JSON document."""
    return F.expr(JSON_DOCUMENT_SQL)


def json_document_in_array() -> Column:
    """The document of :func:`json_document` as ``$[0]`` of a VARIANT, which saves a copy of it."""
    return F.expr(_WHOLE_SQL % "v")
