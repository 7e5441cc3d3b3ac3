"""Plain-Python statements of ingest and report rules, used as test oracles."""

import datetime as dt
import json
import re

DT_RE = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ")


def accept(value):
    """The flat event of a topic value, or None when it is rejected."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8") if isinstance(value, bytes) else value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    meta, perf = obj.get("meta"), obj.get("performer")
    if not isinstance(meta, dict) or not isinstance(perf, dict):
        return None
    text = meta.get("dt")
    if not isinstance(text, str) or not DT_RE.fullmatch(text):
        return None
    try:
        date = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    for v in (meta.get("domain"), meta.get("uri"), obj.get("page_title"), perf.get("user_text")):
        if not isinstance(v, str):
            return None
    pid = obj.get("page_id")
    if not isinstance(pid, int) or isinstance(pid, bool):
        return None
    if not isinstance(perf.get("user_is_bot"), bool):
        return None
    uid = perf.get("user_id")
    if uid is None:
        uid = 0
    if not isinstance(uid, int) or isinstance(uid, bool):
        return None
    return (date, meta["domain"], pid, obj["page_title"], meta["uri"], uid,
            perf["user_is_bot"], perf["user_text"], date.hour)


def parse_frame(frame):
    """(event, data) of one feed frame."""
    event, datas = None, []
    for line in frame.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line.startswith("event:"):
            event = line[6:][1:] if line[6:].startswith(" ") else line[6:]
        elif line.startswith("data:"):
            datas.append(line[5:][1:] if line[5:].startswith(" ") else line[5:])
    return (event if event is not None else "message", "\n".join(datas) if datas else None)


def strict_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False
