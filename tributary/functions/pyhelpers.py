"""Small per-value Python helpers that run inside Arrow-batched UDFs.

The module is shipped to executors by value, so the helpers work where the
package is not installed on the workers.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Logged Spark type names that differ from their typeName.
TYPE_NAMES = {"bigint": "long", "int": "integer", "smallint": "short", "tinyint": "byte"}


def split_read_schema(schema: str | None) -> list[dict] | None:
    """Top-level (name, type name) pairs of a ``struct<...>`` type string."""
    if schema is None or not schema.startswith("struct<") or not schema.endswith(">"):
        return None
    body = schema[len("struct<"):-1]
    parts, depth, cur = [], 0, []
    for ch in body:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    fields = []
    for p in parts:
        name, _, typ = p.partition(":")
        typ = typ.strip()
        base = typ.split("<", 1)[0].split("(", 1)[0].strip()
        if base in ("struct", "array", "map"):
            typ = base
        fields.append({"name": name.strip(), "type": TYPE_NAMES.get(typ, typ)})
    return fields


def _clean(value):
    """Drop null members at every depth; drop null list items, then list
    items that are empty objects after cleaning."""
    if isinstance(value, dict):
        return {k: _clean(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        items = [_clean(v) for v in value if v is not None]
        return [v for v in items if not (isinstance(v, dict) and not v)]
    return value


def canonical_json(text: str | None) -> str | None:
    """One JSON document with sorted keys and nulls removed, or None when
    the text is not a JSON object."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return json.dumps(_clean(doc), sort_keys=True, separators=(",", ":"), ensure_ascii=True)


def flatten_json(text: str | None) -> list[dict] | None:
    """Leaf (path, JSON value) pairs of a document.  List items that are
    objects with a "name" are keyed by it, others by index; each list also
    records its length under "<path>#len"."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    out: list[dict] = []

    def walk(v, path):
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, f"{path}.{k}" if path else k)
        elif isinstance(v, list):
            out.append({"path": f"{path}#len", "value": str(len(v))})
            for i, x in enumerate(v):
                key = x.get("name") if isinstance(x, dict) and isinstance(x.get("name"), str) else str(i)
                walk(x, f"{path}[{key}]")
        else:
            out.append({"path": path, "value": json.dumps(v)})

    walk(doc, "")
    return out
