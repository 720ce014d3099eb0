"""A plain-Python model of the daily job, written directly from the rules,
used to check the Spark job on small tables.

It walks the runs in order and keeps every table as Python dictionaries; it
is deliberately simple and slow, and only meant for tables of a few thousand
records.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

import duckdb

# Unicode white space (the White_Space property).
WS_CLASS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WS = re.compile(f"^{WS_CLASS}+|{WS_CLASS}+$")


def clean(value):
    if value is None:
        return None
    out = WS.sub("", value.replace("null", ""))
    return out or None


def scd(key, ts):
    return hashlib.md5(f"{key}|{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}".encode()).hexdigest()


def source(path):
    return re.sub(r"\.json$", "", path.split("/")[-1])


def load(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")

    def rows(name):
        cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cols = [d[0] for d in cur.description]
        out = []
        for r in cur.fetchall():
            out.append(dict(zip(cols, r)))
        return out

    return rows("match_envelopes"), rows("team_envelopes"), rows("area_payloads")


def g(value, *path):
    """Nested field lookup that passes NULL through."""
    for key in path:
        if value is None:
            return None
        value = value[key]
    return value


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def scd2_apply(history, batch_rows, key, checked, run):
    """history: list of dicts; batch_rows: list of dicts (distinct)."""
    counts = defaultdict(list)
    for r in batch_rows:
        if r[key] is not None:
            counts[r[key]].append(r)
    open_by_key = {h[key]: h for h in history if h["end_date"] is None}
    for k, rows in counts.items():
        if len(rows) != 1:
            continue
        row = rows[0]
        old = open_by_key.get(k)
        if old is not None and all(old[c] == row[c] for c in checked):
            continue
        if old is not None:
            old["end_date"] = run
        history.append({**row, "scd_id": scd(k, run), "modified_date": run, "start_date": run, "end_date": None})


def upsert_apply(target, batch_rows, key, tracked, null_safe):
    counts = defaultdict(list)
    for r in batch_rows:
        if r[key] is not None:
            counts[r[key]].append(r)
    delta = {}
    for k, rows in counts.items():
        if len(rows) != 1:
            continue
        row = rows[0]
        old = target.get(k)
        if old is None:
            delta[k] = "insert"
        elif any(
            (old[c] != row[c]) if null_safe else (old[c] is not None and row[c] is not None and old[c] != row[c])
            for c in tracked
        ):
            delta[k] = "update"
        else:
            continue
        target[k] = row
    return delta


FACT_TRACKED = ("datetime_id", "home_team_id", "away_team_id", "area_id", "status", "competition_group")
SEASON_TRACKED = ("current_matchday", "start_date", "end_date", "winner_id", "matches_played", "status")


def run_model(folder, fact_tracked=FACT_TRACKED, fact_null_safe=False):
    matches, teams, payloads = load(folder)
    for r in matches + teams + payloads:
        for c in ("run_ts", "landed_at", "fetched_at"):
            if c in r:
                r[c] = naive(r[c])
    runs = sorted({r["run_ts"] for r in matches} | {r["run_ts"] for r in teams})
    # Areas: per payload pass/fail.
    distinct_payloads = {p["payload_id"]: p for p in payloads}.values()
    passing = []
    for p in distinct_payloads:
        areas = p["areas"] or []
        ids = [a["id"] for a in areas]
        names = [a["name"] for a in areas]
        ok = None not in ids and None not in names
        ok = ok and len([i for i in ids]) == len(set(ids)) and len(names) == len(set(names))
        if ok:
            passing.append(p)
    comp_hist, team_hist = [], []
    calendar, seasons, fact = {}, {}, {}
    known = set()
    deltas = []
    for run in runs:
        m_lines = {l["envelope_id"]: l for l in matches if l["run_ts"] == run}.values()
        t_lines = {l["envelope_id"]: l for l in teams if l["run_ts"] == run}.values()
        before = [p for p in passing if p["fetched_at"] < run]
        area_ids = set()
        if before:
            chosen = max(before, key=lambda p: (p["fetched_at"], p["payload_id"]))
            area_ids = {a["id"] for a in chosen["areas"] or []}
        records = [(l, m) for l in m_lines for m in (l["matches"] or [])]
        comps = {
            (g(l, "competition", "id"), g(m, "area", "id"), g(l, "competition", "name"),
             g(l, "competition", "type"), g(l, "competition", "emblem"))
            for l, m in records
        }
        comp_batch = [dict(zip(["competition_id", "area_id", "name", "type", "emblem"], c)) for c in comps]
        scd2_apply(comp_hist, [c for c in comp_batch if c["competition_id"] is not None], "competition_id",
                   ("name", "emblem", "area_id"), run)
        known |= {g(l, "competition", "id") for l in m_lines if l["matches"] and g(l, "competition", "id") is not None}
        team_rows = set()
        for l in t_lines:
            if g(l, "competition", "id") not in known:
                continue
            for t in l["teams"] or []:
                team_rows.add((t["id"], g(t, "area", "id"), t["name"], t["crest"], t["clubColors"],
                               t["founded"], t["website"], clean(t["address"]), t["venue"]))
        cols = ["team_id", "area_id", "name", "emblem", "colors", "foundation_year", "website", "address", "stadion"]
        scd2_apply(team_hist, [dict(zip(cols, t)) for t in team_rows if t[0] is not None], "team_id",
                   ("name", "emblem", "colors", "website", "address", "stadion", "area_id"), run)
        # Calendar.
        new = {}
        for _, m in records:
            ts = naive(m["utcDate"])
            if ts is None:
                continue
            key = int(ts.strftime("%Y%m%d%H%M%S"))
            if key not in calendar and (key not in new or ts < new[key]):
                new[key] = ts
        calendar.update(new)
        open_comp = {h["competition_id"]: h for h in comp_hist if h["end_date"] is None}
        open_team = {h["team_id"]: h for h in team_hist if h["end_date"] is None}
        teams_by_name = defaultdict(list)
        for h in open_team.values():
            teams_by_name[h["name"]].append(h["scd_id"])
        # Seasons.
        staged = set()
        for l, m in records:
            s = m["season"] or {}
            w = s.get("winner")
            if w is not None and w.lstrip().startswith("{"):
                w = json.loads(w).get("name")
            total, played = g(l, "resultSet", "count"), g(l, "resultSet", "played")
            remaining = None if total is None or played is None else total - played
            staged.add((s.get("id"), g(m, "competition", "id"), w, s.get("startDate"), s.get("endDate"),
                        None if source(l["object_path"]) == "CL_matches" else s.get("currentMatchday"),
                        played, remaining, total, "FINISHED" if remaining == 0 else "ONGOING"))
        season_rows = set()
        for sid, cid, w, sd, ed, cmd, played, rem, total, status in staged:
            comp_key = open_comp[cid]["scd_id"] if cid in open_comp else None
            winners = teams_by_name.get(w, [None]) if w is not None else [None]
            for wid in winners:
                season_rows.add((sid, comp_key, wid, sd, ed, cmd, played, rem, total, status))
        scols = ["season_id", "competition_id", "winner_id", "start_date", "end_date", "current_matchday",
                 "matches_played", "matches_remaining", "matches_total", "status"]
        upsert_apply(seasons, [dict(zip(scols, s)) for s in season_rows], "season_id", SEASON_TRACKED, False)
        # Fact.
        by_instant = {v: k for k, v in calendar.items()}
        fact_rows = set()
        for l, m in records:
            cid = g(l, "competition", "id")
            comp = open_comp.get(cid)
            ctype = comp["type"] if comp else None
            score = m["score"] or {}
            ht, ft = score.get("halfTime") or {}, score.get("fullTime") or {}
            home = g(m, "homeTeam", "id")
            away = g(m, "awayTeam", "id")
            area = g(m, "area", "id")
            sid = g(m, "season", "id")
            md = None if ctype is not None and ctype != "LEAGUE" else m["matchday"]
            stage = None if ctype == "LEAGUE" else m["stage"]
            group = None if ctype == "LEAGUE" else m["group"]
            fact_rows.add((
                m["id"], comp["scd_id"] if comp else None, sid if sid in seasons else None,
                by_instant.get(naive(m["utcDate"])), open_team[home]["scd_id"] if home in open_team else None,
                open_team[away]["scd_id"] if away in open_team else None, area if area in area_ids else None,
                ht.get("home"), ht.get("away"), ft.get("home"), ft.get("away"), score.get("winner"),
                score.get("duration"), m["status"], md, stage, group,
            ))
        fcols = ["match_id", "competition_id", "season_id", "datetime_id", "home_team_id", "away_team_id", "area_id",
                 "half_time_home_goals", "half_time_away_goals", "full_time_home_goals", "full_time_away_goals",
                 "winner", "duration", "status", "season_matchday", "competition_stage", "competition_group"]
        delta = upsert_apply(fact, [dict(zip(fcols, f)) for f in fact_rows], "match_id", fact_tracked, fact_null_safe)
        deltas.extend((run, k, v) for k, v in delta.items())
    return {
        "fact": [tuple(r.values()) for r in fact.values()],
        "seasons": [tuple(r.values()) for r in seasons.values()],
        "deltas": deltas,
        "teams": team_hist,
    }
