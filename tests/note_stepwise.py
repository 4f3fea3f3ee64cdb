"""A plain, statement-by-statement replay of note images, used only to check
the distributed jobs on small tables."""

from __future__ import annotations

import math

import pandas as pd

ASSIGNED = ["object_id", "column_id", "parent_note_id", "note"]
COMPARED = [*ASSIGNED, "created"]


def _val(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _same(a, b):
    return all(_val(a[c]) == _val(b[c]) for c in COMPARED)


def _text(column, value):
    if value is None:
        return None
    return value if column == "note" else str(int(value))


def replay(notes: pd.DataFrame, images: pd.DataFrame, details: bool = False):
    """Returns (final note dict, change feed rows, inserted rows), and with
    ``details`` also the flagged images, the per-column update audit and the lost edits."""
    state = {int(r["note_id"]): {c: _val(r[c]) for c in COMPARED} for r in notes.to_dict("records")}
    next_id = max(state) if state else 0
    feed, inserted, flags, audit, lost = [], [], [], [], []
    stmts = images[["stmt_id", "stmt_ts"]].drop_duplicates().sort_values(["stmt_ts", "stmt_id"])
    for stmt_id, stmt_ts in stmts.itertuples(index=False):
        imgs = images[images["stmt_id"] == stmt_id].sort_values("row_seq").to_dict("records")
        before = {int(i["note_id"]): i for i in imgs if i["image"] == "deleted" and _val(i["note_id"]) is not None}
        after = {int(i["note_id"]): i for i in imgs if i["image"] == "inserted" and _val(i["note_id"]) is not None}
        snapshot = dict(state)
        for i in imgs:
            nid = _val(i["note_id"])
            if nid is None:
                if i["image"] == "deleted":
                    flags.append((stmt_id, "deleted", i["row_seq"], None, "missing_note"))
                continue
            nid = int(nid)
            if i["image"] == "deleted":
                if nid not in snapshot:
                    flags.append((stmt_id, "deleted", i["row_seq"], nid, "missing_note"))
                elif not _same(snapshot[nid], i):
                    flags.append((stmt_id, "deleted", i["row_seq"], nid, "stale_before"))
            elif nid in before and nid not in snapshot:
                flags.append((stmt_id, "inserted", i["row_seq"], nid, "missing_note"))
            elif nid not in before:
                flags.append((stmt_id, "inserted", i["row_seq"], nid, "ignored_key"))
        for nid, a in after.items():
            if nid in before and nid in snapshot:
                cur = snapshot[nid]
                if _same(cur, a):
                    feed.append((stmt_id, nid, "noop", *[cur[c] for c in COMPARED]))
                else:
                    new = {**{c: _val(a[c]) for c in ASSIGNED}, "created": cur["created"]}
                    for c in ASSIGNED:
                        if cur[c] != new[c]:
                            audit.append((stmt_id, nid, c, _text(c, cur[c]), _text(c, new[c])))
                            if _val(before[nid][c]) == new[c]:
                                lost.append(audit[-1])
                    state[nid] = new
                    feed.append((stmt_id, nid, "update", *[new[c] for c in COMPARED]))
        for nid in before:
            if nid not in after and nid in snapshot:
                feed.append((stmt_id, nid, "delete", *[snapshot[nid][c] for c in COMPARED]))
                del state[nid]
        for i in imgs:
            nid = _val(i["note_id"])
            if i["image"] == "inserted" and (nid is None or int(nid) not in before):
                next_id += 1
                created = _val(i["created"]) or stmt_ts
                new = {**{c: _val(i[c]) for c in ASSIGNED}, "created": created}
                state[next_id] = new
                feed.append((stmt_id, next_id, "insert", *[new[c] for c in COMPARED]))
                inserted.append((stmt_id, i["row_seq"], next_id, new["object_id"], created))
    if details:
        return state, feed, inserted, flags, audit, lost
    return state, feed, inserted
