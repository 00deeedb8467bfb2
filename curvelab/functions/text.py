"""Column expressions for the text fields of run configurations and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""^(['"])(.*)\1$"""
_KEY_VALUE = r"^(.*?): (.*)$"
_NOISY = r"^(.*)_noisy_([0-9]+)$"


def unquote(c: Column) -> Column:
    """Remove one pair of surrounding single or double quotes."""
    return F.when(c.rlike(_QUOTED), F.regexp_extract(c, _QUOTED, 2)).otherwise(c)


def config_entries(text: Column) -> Column:
    """Parse ``key: value`` lines into an array of (key, value) structs.

    CRLF counts as LF; blank lines, comment lines and lines without ': '
    are skipped; each line splits at its first ': '; values lose one pair of
    surrounding quotes and the text ``null`` becomes NULL.  Later lines win
    over earlier lines with the same key.
    """
    lines = F.split(F.regexp_replace(text, "\r\n", "\n"), "\n")
    kept = F.filter(
        lines,
        lambda s: (~s.startswith("#")) & (F.trim(s) != "") & s.contains(": "),
    )

    def entry(s: Column) -> Column:
        value = unquote(F.trim(F.regexp_extract(s, _KEY_VALUE, 2)))
        return F.struct(
            F.trim(F.regexp_extract(s, _KEY_VALUE, 1)).alias("key"),
            F.when(value != "null", value).alias("value"),
        )

    entries = F.transform(kept, entry)
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries) - i - 1), lambda x: x["key"] == e["key"]
        ),
    )


def entry_value(entries: Column, key: str) -> Column:
    """The value of ``key`` in an entry array, NULL when absent."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))[
        "value"
    ]


def to_boolean(c: Column) -> Column:
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def base_operator(op: Column) -> Column:
    """The operator token without a trailing ``_noisy_K``."""
    return F.when(op.rlike(_NOISY), F.regexp_extract(op, _NOISY, 1)).otherwise(op)


def noise_count(op: Column) -> Column:
    """K of a trailing ``_noisy_K``, else NULL."""
    return F.when(op.rlike(_NOISY), F.regexp_extract(op, _NOISY, 2).try_cast("int"))


def last_path_segment(path: Column) -> Column:
    """The last non-empty segment of a '/'-separated path."""
    return F.try_element_at(F.filter(F.split(path, "/"), lambda s: s != ""), F.lit(-1))


def name_fields(name: Column) -> Column:
    """``KEY-VALUE`` fields of a run name joined by '_', as (key, value) structs;
    each field splits at its first '-', so ``SD--1`` has value ``-1``."""
    return F.transform(
        F.split(name, "_"),
        lambda f: F.struct(
            F.substring_index(f, "-", 1).alias("key"),
            F.when(f.contains("-"), F.regexp_extract(f, r"^[^-]*-(.*)$", 1)).alias("value"),
        ),
    )
