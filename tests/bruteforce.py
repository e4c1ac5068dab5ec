"""Literal, batch-by-batch versions of the incremental loads, for comparison in tests.

They follow the load rules one batch at a time in plain Python, with no set-based reasoning.
"""

from __future__ import annotations

from collections import defaultdict


def load_sequential(rows, values, text_col, parents=None, max_len=255, order=None):
    """rows: dicts with the values plus ingestion_datetime and object_key.

    parents: {column: {id: loaded_at or None}} checked as "loaded no later than the batch".
    Returns (inserted, quarantine, metrics) where inserted maps id -> (tuple, object_key).
    """
    parents = parents or {}
    batches = defaultdict(list)
    times = {}
    for r in rows:
        batches[r["object_key"]].append(tuple(r[c] for c in values))
        times[r["object_key"]] = r["ingestion_datetime"]
    keys = sorted(batches, key=lambda k: (times[k], k)) if order is None else order
    state = set()
    loaded = {}
    inserted = {}
    quarantine = []
    metrics = {}
    for k in keys:
        t = times[k]
        batch = batches[k]
        state_before = len(state)
        delta = [tp for tp in batch if tp not in state]
        cands = list(dict.fromkeys(delta))
        by_id = defaultdict(int)
        for c in cands:
            if c[0] is not None:
                by_id[c[0]] += 1
        ins = []
        q = 0
        for c in cands:
            row = dict(zip(values, c))
            reasons = []
            if c[0] is None:
                reasons.append("null_id")
            else:
                if c[0] in loaded:
                    reasons.append("id_loaded")
                if by_id[c[0]] > 1:
                    reasons.append("id_in_batch")
            for col, reason in (("department_id", "department_missing"), ("job_id", "job_missing")):
                if col in parents and row[col] is not None:
                    p = parents[col]
                    if row[col] not in p or (p[row[col]] is not None and p[row[col]] > t):
                        reasons.append(reason)
            if row[text_col] is not None and len(row[text_col]) > max_len:
                reasons.append("name_too_long")
            if reasons:
                q += 1
                for r in reasons:
                    quarantine.append((k, r, c))
            else:
                ins.append(c)
        for c in ins:
            state.add(c)
            loaded[c[0]] = t
            inserted[c[0]] = (c, k)
        metrics[k] = (len(batch), state_before, len(delta), len(ins), q)
    return inserted, quarantine, metrics, loaded
