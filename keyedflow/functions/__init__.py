"""Scalar column expressions used by the jobs."""

from keyedflow.functions.text import (
    append_if_absent,
    bytes_to_long,
    epoch_millis,
    from_millis,
    join_label,
    long_to_bytes,
    render_list,
    tokenize,
    utf8_bytes,
    utf8_text,
    word_parts,
)

__all__ = [
    "append_if_absent", "bytes_to_long", "epoch_millis", "from_millis", "join_label",
    "long_to_bytes", "render_list", "tokenize",
    "utf8_bytes", "utf8_text", "word_parts",
]
