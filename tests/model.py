"""Event-at-a-time model of the enrichment and limiter semantics.

A direct, unoptimized transcription of the behaviour the Spark jobs must
reproduce, used as the brute-force answer in tests. Input changes are dicts
with ``seq, entity, ref, event_ts`` (epoch seconds or any orderable number),
``customer_number`` and ``address_id``.
"""

from __future__ import annotations

from collections import defaultdict


def joins(changes):
    """Replay changes in seq order; return the rows each joiner emits."""
    phones = defaultdict(list)
    address = {}            # address_id -> (ref, owner)
    held_phones = {}        # address_id -> phone list held by the address joiner
    customer = {}           # customer_number -> ref
    held_list = {}          # customer_number -> (address_id, address_ref, phone_refs)
    out = {"phone_lists": [], "address_phones": [], "orphan_phones": [], "customer_facts": []}
    first_address = {}
    for ch in sorted(changes, key=lambda c: c["seq"]):
        ent, ref, seq = ch["entity"], ch["ref"], ch["seq"]
        ap = None
        if ent == "phone":
            a = ch["address_id"]
            phones[a].append(ref)
            plist = list(phones[a])
            out["phone_lists"].append(dict(ref=ref, address_id=a, seq=seq, phone_refs=plist))
            if a in address:
                held_phones[a] = plist
                ap = dict(ref=ref, address_id=a, customer_number=address[a][1], seq=seq,
                          event_ts=ch["event_ts"], address_ref=address[a][0], phone_refs=plist)
            else:
                out["orphan_phones"].append(dict(ref=ref, address_id=a, seq=seq))
        elif ent == "address":
            a = ch["address_id"]
            first_address.setdefault(a, seq)
            address[a] = (ref, ch["customer_number"])
            ap = dict(ref=ref, address_id=a, customer_number=ch["customer_number"], seq=seq,
                      event_ts=ch["event_ts"], address_ref=ref, phone_refs=list(held_phones.get(a, [])))
        else:
            c = ch["customer_number"]
            customer[c] = ref
            if c in held_list:
                a, aref, pl = held_list[c]
                out["customer_facts"].append(dict(ref=ref, customer_number=c, seq=seq, event_ts=ch["event_ts"],
                                                  customer_ref=ref, address_id=a, address_ref=aref, phone_refs=pl))
        if ap is not None:
            out["address_phones"].append(ap)
            c = ap["customer_number"]
            held_list[c] = (ap["address_id"], ap["address_ref"], ap["phone_refs"])
            if c in customer:
                out["customer_facts"].append(dict(ref=ref, customer_number=c, seq=seq, event_ts=ch["event_ts"],
                                                  customer_ref=customer[c], address_id=ap["address_id"],
                                                  address_ref=ap["address_ref"], phone_refs=ap["phone_refs"]))
    for row in out["orphan_phones"]:
        later = first_address.get(row["address_id"])
        row["address_seen_later"] = later is not None and later > row["seq"]
    return out


def all_address_facts(changes):
    """Facts listing every address a customer currently owns (sorted by address id)."""
    res = joins(changes)
    ap_by_seq = {r["seq"]: r for r in res["address_phones"]}
    owner = {}              # address_id -> owner
    current = {}            # address_id -> (address_ref, phone_refs)
    customer = {}
    ever = defaultdict(set)
    facts = []

    def fact(c, ch):
        if c not in customer or not ever[c]:
            return
        items = sorted((a, current[a][0], current[a][1]) for a, o in owner.items() if o == c)
        facts.append(dict(ref=ch["ref"], customer_number=c, seq=ch["seq"], customer_ref=customer[c],
                          addresses=items))

    for ch in sorted(changes, key=lambda c: c["seq"]):
        if ch["entity"] == "customer":
            customer[ch["customer_number"]] = ch["ref"]
            fact(ch["customer_number"], ch)
            continue
        ap = ap_by_seq.get(ch["seq"])
        if ap is None:
            continue
        a, new = ap["address_id"], ap["customer_number"]
        old = owner.get(a)
        owner[a] = new
        current[a] = (ap["address_ref"], ap["phone_refs"])
        ever[new].add(a)
        fact(new, ch)
        if old is not None and old != new:
            fact(old, ch)
    return facts


def windows_of(ts, size, slide):
    """Epoch-aligned windows [start, start + size) that contain ts."""
    start = (ts // slide) * slide
    out = []
    while start > ts - size:
        out.append((start, start + size))
        start -= slide
    return sorted(out)


def limiter(facts, size, slide, n, order="arrival"):
    """Rank facts per customer and window, ignoring lateness."""
    groups = defaultdict(list)
    for f in facts:
        for w in windows_of(f["event_ts"], size, slide):
            groups[(f["customer_number"], w)].append(f)
    rows = []
    for (c, w), fs in groups.items():
        key = (lambda f: f["seq"]) if order == "arrival" else (lambda f: (f["event_ts"], f["seq"]))
        for rank, f in enumerate(sorted(fs, key=key), 1):
            rows.append(dict(ref=f["ref"], customer_number=c, seq=f["seq"], window_start=w[0],
                             window_end=w[1], rank=rank, route="accepted" if rank <= n else "discarded"))
    return rows


def watermarks(facts, out_of_orderness):
    """Per fact: max event time of all earlier facts minus the bound (None for the first)."""
    best = None
    out = {}
    for f in sorted(facts, key=lambda f: f["seq"]):
        out[f["ref"]] = None if best is None else best - out_of_orderness
        best = f["event_ts"] if best is None else max(best, f["event_ts"])
    return out


def late_refire(facts, size, slide, n, out_of_orderness, lateness):
    """Limiter output with late re-firings; returns (rows, dropped refs)."""
    wm = watermarks(facts, out_of_orderness)
    groups = defaultdict(list)
    dropped = []
    for f in sorted(facts, key=lambda f: f["seq"]):
        w_ = wm[f["ref"]]
        kept_any = False
        for (s, e) in windows_of(f["event_ts"], size, slide):
            if w_ is None or w_ < e:
                cls = "on_time"
            elif w_ < e + lateness:
                cls = "late"
            else:
                continue
            kept_any = True
            groups[(f["customer_number"], s, e)].append((f, cls, w_))
        if not kept_any:
            dropped.append(f["ref"])
    rows = []
    for (c, s, e), items in groups.items():
        on_time = [f for f, cls, _ in items if cls == "on_time"]
        firings = []
        if on_time:
            firings.append((0, on_time, e))
        kept = []
        k = 0
        for f, cls, w_ in items:
            kept.append(f)
            if cls == "late":
                k += 1
                firings.append((k, list(kept), w_))
        for firing, members, fired_at in firings:
            for rank, f in enumerate(members, 1):
                rows.append(dict(ref=f["ref"], customer_number=c, seq=f["seq"], window_start=s, window_end=e,
                                 firing=firing, rank=rank, route="accepted" if rank <= n else "discarded",
                                 fired_at=fired_at))
    return rows, dropped
