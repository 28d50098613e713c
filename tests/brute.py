"""Brute-force, single-process definitions of a few results, for tests."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$")


def iso(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, f, z = m.groups()
    frac = (f or "")[:6].ljust(6, "0")
    zone = "+00:00" if z in (None, "Z") else z
    try:
        ts = datetime.fromisoformat(f"{y}-{mo}-{d}T{h or '00'}:{mi or '00'}:{s or '00'}.{frac}{zone}")
    except ValueError:
        return None
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def parsed_events(rows, need_job=True):
    """Distinct object payloads with run id (and job) at their smallest msg_id."""
    first = {}
    for msg_id, _, _, _, text in sorted(rows):
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict) or text in first:
            continue
        first[text] = (msg_id, doc)
    out = []
    for msg_id, doc in first.values():
        run = (doc.get("run") or {}).get("runId")
        job = doc.get("job") or {}
        if run is None or (need_job and (job.get("namespace") is None or job.get("name") is None)):
            continue
        out.append((msg_id, doc))
    return sorted(out, key=lambda x: x[0])


def fold_runs(rows):
    runs = {}
    for msg_id, doc in parsed_events(rows):
        r = runs.setdefault(doc["run"]["runId"], {"events": []})
        r["events"].append((msg_id, doc))
    out = {}
    for run_id, r in runs.items():
        evs = r["events"]
        job = evs[0][1]["job"]
        types = [d.get("eventType") for _, d in evs]
        starts = [iso(d.get("eventTime")) for _, d in evs if d.get("eventType") == "START"]
        ends = [iso(d.get("eventTime")) for _, d in evs if d.get("eventType") in ("COMPLETE", "FAIL", "ABORT")]
        starts = [t for t in starts if t]
        ends = [t for t in ends if t]
        state = ("FAIL" if "FAIL" in types else "ABORT" if "ABORT" in types
                 else "COMPLETE" if "COMPLETE" in types else "RUNNING")
        s = min(starts) if starts else None
        e = max(ends) if ends else None
        dur = int((e - s).total_seconds() * 1000) if s and e else None
        out[run_id] = (job["namespace"], job["name"], state, s, e, dur, len(evs))
    return out


def run_datasets(rows):
    out = set()
    for _, doc in parsed_events(rows, need_job=False):
        for direction, key in (("input", "inputs"), ("output", "outputs")):
            for d in doc.get(key) or []:
                if isinstance(d, dict) and d.get("namespace") is not None and d.get("name") is not None:
                    out.add((doc["run"]["runId"], direction, d["namespace"], d["name"]))
    return out
