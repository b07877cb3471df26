"""Path expressions: glob matching, path splitting and lexical resolution.

Paths are compared bytewise and case-sensitively.  Names may hold spaces,
tabs and newlines, so nothing here uses a regular expression with ``.``;
globs are translated to ``LIKE`` patterns, whose wildcards cross newlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_like(pattern: str) -> str:
    """Translate a whole-path glob into a ``LIKE`` pattern with ``\\`` as escape.

    ``*`` is any text including ``/`` and the empty text, ``?`` one
    character; ``%``, ``_`` and ``\\`` stand for themselves.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_glob(name: Column, pattern: str) -> Column:
    """True when the glob covers the whole of ``name``."""
    return name.like(glob_to_like(pattern))


def basename(name: Column) -> Column:
    """Text after the last ``/``; the whole name if it has none."""
    return F.substring_index(name, "/", -1)


def parent_directory(name: Column) -> Column:
    """Text before the last ``/``: empty for ``/etc``, ``.`` when there is no slash."""
    last = F.length(basename(name))
    return F.when(F.instr(name, "/") == 0, F.lit(".")).otherwise(
        F.substring(name, F.lit(1), F.length(name) - last - 1)
    )


def top_directory(name: Column) -> Column:
    """The name up to, not including, its second ``/``: ``/etc/ssh/x`` gives ``/etc``."""
    return F.substring_index(name, "/", 2)


def path_parts(name: Column) -> Column:
    """The non-empty ``/``-separated parts of a path."""
    return F.filter(F.split(name, "/"), lambda p: p != "")


def normalize_path(path: Column) -> Column:
    """Resolve a path lexically: drop empty and ``.`` parts, let ``..`` remove one part.

    ``..`` never climbs above ``/``; the result always starts with ``/``.
    """
    parts = F.split(path, "/")
    resolved = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, p: F.when((p == "") | (p == "."), acc)
        .when(p == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(p))),
    )
    return F.concat(F.lit("/"), F.array_join(resolved, "/"))


def link_target(parent: Column, target: Column) -> Column:
    """Absolute, lexically resolved target of a link stored under ``parent``."""
    raw = F.when(target.startswith("/"), target).otherwise(F.concat(parent, F.lit("/"), target))
    return normalize_path(raw)


def extension(base: Column) -> Column:
    """Lower-cased text after the last dot of a base name, if that dot is neither first nor last."""
    ext = F.substring_index(base, ".", -1)
    dot = F.length(base) - F.length(ext)
    return F.when((dot > 1) & (F.length(ext) > 0), F.lower(ext)).otherwise(F.lit(""))


def under(name: Column, directory: Column) -> Column:
    """True when ``name`` lies strictly below ``directory`` (any name when it is ``/``)."""
    return F.when(directory == "/", name != "/").otherwise(
        name.startswith(F.concat(directory, F.lit("/")))
    )


def ancestors(name: Column) -> Column:
    """Every directory above an absolute path, from ``/`` down: ``/etc/ssh/x`` gives ``/, /etc, /etc/ssh``."""
    parts = F.split(name, "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                        lambda n: F.when(n == 1, F.lit("/")).otherwise(F.array_join(F.slice(parts, F.lit(1), n), "/")))
    return F.when(F.size(parts) > 1, above).otherwise(F.array().cast("array<string>"))
