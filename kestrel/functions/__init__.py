"""Column expressions shared by the operators (all JVM-side built-ins)."""

from kestrel.functions.common import (
    count_tag,
    has_tag,
    int_text,
    long_text,
    safe_ratio,
    single_object_keys,
    strip_ws,
    without_club_suffix,
)

__all__ = [
    "count_tag",
    "has_tag",
    "int_text",
    "long_text",
    "safe_ratio",
    "single_object_keys",
    "strip_ws",
    "without_club_suffix",
]
