"""Plain-Python statement of the export rules over saved responses (lists of dicts)."""

from __future__ import annotations

import collections
import json


def _load(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def successful_list(body):
    b = _load(body)
    return isinstance(b, dict) and b.get("ok") is True and isinstance(b.get("channels"), list)


def directory(lists):
    out = collections.Counter()
    for r in lists:
        b = _load(r["body"])
        if not successful_list(r["body"]):
            continue
        cursor = (b.get("response_metadata") or {}).get("next_cursor")
        for c in b["channels"]:
            if c is None:
                continue
            out[(r["response_id"], r["export_run_id"], r["team_id"], r["fetched_at"], c.get("id"), c.get("name"),
                 c.get("is_archived"), isinstance(cursor, str) and cursor != "")] += 1
    return out


def listed(lists):
    names = {}
    for r in lists:
        if successful_list(r["body"]):
            for c in _load(r["body"])["channels"]:
                if c is not None:
                    names[(r["team_id"], r["export_run_id"], c.get("id"))] = c.get("name")
    return names


def counted(histories, lists):
    names = listed(lists)
    out = []
    for h in histories:
        b = _load(h["body"])
        if not isinstance(b, dict) or not isinstance(b.get("messages"), list):
            continue
        key = (h["team_id"], h["export_run_id"], h["channel_id"])
        if key in names:
            out.append((h, names[key], b["messages"]))
    return out


def history_messages(histories, lists):
    out = collections.Counter()
    for h, name, msgs in counted(histories, lists):
        for i, m in enumerate(msgs):
            out[(h["response_id"], h["team_id"], h["channel_id"], name, i, m.get("ts"), m.get("text"),
                 m.get("user"), m.get("subtype"), m.get("thread_ts"))] += 1
    return out


def final_archives(histories, lists):
    run_at = {}
    for r in lists:
        if successful_list(r["body"]):
            k = (r["team_id"], r["export_run_id"])
            run_at[k] = min(run_at.get(k, r["fetched_at"]), r["fetched_at"])
    per_run = {}
    for h, name, msgs in counted(histories, lists):
        k = (h["team_id"], h["export_run_id"], h["channel_id"])
        order = (h["fetched_at"], h["response_id"])
        if k not in per_run or order > per_run[k][0]:
            per_run[k] = (order, name, msgs)
    final = {}
    for (team, run, _cid), (_, name, msgs) in per_run.items():
        order = (run_at[(team, run)], run)
        if (team, name) not in final or order > final[(team, name)][0]:
            final[(team, name)] = (order, run, msgs)
    return {(team, name): (run, [(m.get("ts"), m.get("text"), name) for m in msgs])
            for (team, name), (_, run, msgs) in final.items()}


def merged(histories, lists):
    versions = collections.defaultdict(list)
    latest_name = {}
    for h, name, msgs in counted(histories, lists):
        order = (h["fetched_at"], h["response_id"])
        k = (h["team_id"], h["channel_id"])
        if k not in latest_name or order > latest_name[k][0]:
            latest_name[k] = (order, name)
        for m in msgs:
            if m.get("ts") is not None:
                versions[(h["team_id"], h["channel_id"], m["ts"])].append((order, m))
    out = {}
    for k, vs in versions.items():
        vs.sort(key=lambda v: v[0])
        win = vs[-1][1]
        out[k] = (latest_name[k[:2]][1], win.get("text"), "edited" in win and win["edited"] is not None,
                  vs[0][0][0], max(v[0][0] for v in vs))
    return out


def failures(lists, histories):
    out = collections.Counter()
    for kind, rows, field in (("list", lists, "channels"), ("history", histories, "messages")):
        for r in rows:
            b = _load(r["body"])
            if b is None:
                err = "unparseable"
            elif isinstance(b, dict) and b.get("ok") is False:
                err = b.get("error") if isinstance(b.get("error"), str) else "unknown"
            elif not (isinstance(b, dict) and isinstance(b.get(field), list)):
                err = "missing_array"
            else:
                continue
            out[(kind, r["export_run_id"], r["team_id"], err)] += 1
    return out


def _month(ts):
    import datetime as dt
    try:
        seconds = float(ts)
    except (TypeError, ValueError):
        return None
    ms = int(seconds * 1000.0)
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)).strftime("%Y-%m")


def winning_versions(histories, lists):
    """(team, channel_id, ts) -> winning message dict."""
    best = {}
    for h, _, msgs in counted(histories, lists):
        order = (h["fetched_at"], h["response_id"])
        for m in msgs:
            if m.get("ts") is None:
                continue
            k = (h["team_id"], h["channel_id"], m["ts"])
            if k not in best or order > best[k][0]:
                best[k] = (order, m)
    return {k: m for k, (_, m) in best.items()}


def mention_counts(histories, lists):
    import re
    out = collections.defaultdict(lambda: [0, 0])
    for (team, cid, ts), m in winning_versions(histories, lists).items():
        users = re.findall(r"<@([^|>]*)(?:\|[^>]*)?>", m.get("text") or "")
        for u in set(users):
            e = out[(team, cid, _month(ts), u)]
            e[0] += users.count(u)
            e[1] += 1
    return {k: tuple(v) for k, v in out.items()}


def join_growth(histories, lists):
    out = collections.defaultdict(lambda: [0, set()])
    for (team, cid, ts), m in winning_versions(histories, lists).items():
        if m.get("subtype") == "channel_join":
            e = out[(team, cid, _month(ts))]
            e[0] += 1
            if m.get("user") is not None:
                e[1].add(m["user"])
    return {k: (n, len(users)) for k, (n, users) in out.items()}


def thread_starts(histories, lists):
    return {k: (m.get("reply_count"), m.get("text")) for k, m in winning_versions(histories, lists).items()
            if m.get("thread_ts") is not None and m.get("thread_ts") == k[2]}


def edits(histories, lists):
    versions = collections.defaultdict(list)
    for h, _, msgs in counted(histories, lists):
        for m in msgs:
            if m.get("ts") is not None:
                versions[(h["team_id"], h["channel_id"], m["ts"])].append(((h["fetched_at"], h["response_id"]), m.get("text")))
    out = collections.Counter()
    for k, vs in versions.items():
        vs.sort(key=lambda v: v[0])
        for (o1, t1), (o2, t2) in zip(vs, vs[1:]):
            if t1 != t2:
                out[(*k, t1, t2, o1[0], o2[0])] += 1
    return out


def freshness(histories, lists):
    archives = final_archives(histories, lists)
    latest = {}
    for r in lists:
        k = r["team_id"]
        if k not in latest or (r["fetched_at"], r["response_id"]) > latest[k][0]:
            latest[k] = ((r["fetched_at"], r["response_id"]), r["export_run_id"])
    names = listed(lists)
    per_run = {}
    for h, name, _ in counted(histories, lists):
        k = (h["team_id"], h["export_run_id"], h["channel_id"])
        if k not in per_run or (h["fetched_at"], h["response_id"]) > per_run[k][0]:
            per_run[k] = ((h["fetched_at"], h["response_id"]), name)
    out = {}
    for (team, name), (run, _) in archives.items():
        cid, at = next((k[2], v[0][0]) for k, v in per_run.items() if k[0] == team and k[1] == run and v[1] == name)
        latest_run = latest[team][1]
        stale = run != latest_run
        reason = None
        if stale:
            now = names.get((team, latest_run, cid))
            reason = "renamed" if now is not None and now != name else ("not_listed" if now is None else "fetch_failed")
        out[(team, name)] = (run, at, latest_run, stale, reason)
    return out


def deleted(histories, lists):
    """(team, channel_id, ts) -> (text, last seen, first missed) of messages that a later response should show."""
    channels = collections.defaultdict(list)
    for h, _, msgs in counted(histories, lists):
        held = {m["ts"]: m.get("text") for m in msgs if m.get("ts") is not None}
        since = min(map(float, held), default=None) if _load(h["body"]).get("has_more") is True else float("-inf")
        channels[(h["team_id"], h["channel_id"])].append(((h["fetched_at"], h["response_id"]), since, held))
    out = {}
    for k, responses in channels.items():
        responses.sort(key=lambda r: r[0])
        for ts in {t for _, _, held in responses for t in held}:
            covering = [r for r in responses if r[1] is not None and r[1] <= float(ts)]
            last = max(i for i, r in enumerate(covering) if ts in r[2])
            if last < len(covering) - 1:
                out[(*k, ts)] = (covering[last][2][ts], covering[last][0][0], covering[last + 1][0][0])
    return out
