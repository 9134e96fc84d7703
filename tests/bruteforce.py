"""Plain-Python versions of the jobs, written straight from their rules.

They loop over rows one at a time with the standard ``json`` module and
serve as an independent check of the Spark plans on small tables.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

DIGITS = re.compile(r"^[0-9]+$")
WS = " \t\r\n"

TOP = [("CreatedAt", "n"), ("Id", "n"), ("Text", "s"), ("Source", "s"), ("Truncated", "b"),
       ("Favorited", "b"), ("Retweeted", "b"), ("FavoriteCount", "n"), ("Retweet", "b"),
       ("RetweetCount", "n")]
USER = [("Id", "n"), ("Name", "s"), ("ScreenName", "s"), ("Location", "s"), ("Description", "s"),
        ("ContributorsEnabled", "b"), ("ProfileImageURL", "s"), ("DefaultProfileImage", "b"),
        ("URL", "s"), ("FollowersCount", "n"), ("FriendsCount", "n"), ("FavouritesCount", "n"),
        ("UtcOffset", "n"), ("Lang", "s"), ("StatusesCount", "n"), ("GeoEnabled", "b"),
        ("Verified", "b"), ("Translator", "b"), ("ListedCount", "n"), ("FollowRequestSent", "b")]
TAG = [("Text", "s"), ("Start", "n"), ("End", "n")]


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def first_object(text: str):
    """The JSON object the text begins with, or raise."""
    i = len(text) - len(text.lstrip(WS))
    obj, _ = _DECODER.raw_decode(text, i)
    return obj


def _leaf_ok(v, kind) -> bool:
    if v is None:
        return True
    if kind == "n":
        if isinstance(v, (dict, list)):
            return False
        if isinstance(v, str):
            return bool(DIGITS.match(v))
        return True
    if kind == "s":
        return not isinstance(v, (dict, list))
    return not isinstance(v, (dict, list))


def _fields_ok(obj, fields) -> bool:
    return all(_leaf_ok(obj.get(n), k) for n, k in fields)


def payload_status(value: bytes | None) -> tuple[str, dict | None]:
    if value is None:
        return "none", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad", None
    if text.strip(WS) == "null":
        return "none", None
    if text == "":
        return "bad", None
    try:
        obj = first_object(text)
    except (ValueError, RecursionError):
        return "bad", None
    if not isinstance(obj, dict) or not _fields_ok(obj, TOP):
        return "bad", None
    user = obj.get("User")
    if user is not None and (not isinstance(user, dict) or not _fields_ok(user, USER)):
        return "bad", None
    tags = obj.get("HashtagEntities")
    if tags is not None:
        if not isinstance(tags, list):
            return "bad", None
        for t in tags:
            if t is not None and (not isinstance(t, dict) or not _fields_ok(t, TAG)):
                return "bad", None
    return "ok", obj


def _num(v):
    if v is None:
        return None
    if isinstance(v, str):
        return int(v)
    return int(v)


def _str(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def records(rows):
    """Distinct records by (partition, offset); rows are dicts of the log."""
    out = {}
    for r in rows:
        out.setdefault((r["partition"], r["offset"]), r)
    return out


def decoded(rows):
    """(partition, offset) -> tweet dict for records that decode."""
    out = {}
    for key, r in records(rows).items():
        status, obj = payload_status(r["value"])
        if status != "ok":
            continue
        user = obj.get("User") or {}
        tags = obj.get("HashtagEntities") or []
        out[key] = {
            "partition": key[0], "offset": key[1], "record_ts": r["timestamp"],
            "created_at_ms": _num(obj.get("CreatedAt")), "tweet_id": _num(obj.get("Id")),
            "text": _str(obj.get("Text")), "source": _str(obj.get("Source")),
            "screen_name": _str(user.get("ScreenName")), "user_name": _str(user.get("Name")),
            "image_url": _str(user.get("ProfileImageURL")),
            "hashtags": [_str((t or {}).get("Text")) if t is not None else None for t in tags],
        }
    return out


def statuses(rows):
    return {k: payload_status(r["value"])[0] for k, r in records(rows).items()}


# Catalog and classification -------------------------------------------------

def catalog(clip_rows, order_rows):
    prio = {r["category"]: r["priority"] for r in order_rows}
    dirs = [r["path"][:-1] for r in clip_rows
            if r["path"].endswith("/") and r["path"].count("/") == 1]
    out = {}
    for d in dirs:
        n = 0
        for r in clip_rows:
            p = r["path"]
            if p.startswith(d + "/"):
                rest = p[len(d) + 1:].rstrip("/")
                if rest and "/" not in rest:
                    n += 1
        out[d] = (n - 1, prio.get(d))
    return out


def match_order(cat):
    return sorted(cat, key=lambda c: (cat[c][1] is None, cat[c][1] or 0, c.encode()))


def classify(text, ordered):
    if text is None:
        return "unknow"
    low = text.lower()
    for c in ordered:
        if c in low or c.replace("-", " ").replace("_", " ") in low:
            return c
    return "unknow"


def votes(tweets, cat):
    ordered = match_order(cat)
    out = []
    for t in tweets.values():
        c = classify(t["text"], ordered)
        if c.lower() != "unknow":
            out.append(dict(t, category=c))
    return out


def round_counts(vote_rows, size=30_000):
    counts = defaultdict(int)
    for v in vote_rows:
        if v["created_at_ms"] is not None:
            ms = v["created_at_ms"]
            counts[(ms - ms % size, v["category"])] += 1
    return counts


def round_winners(counts, k=5):
    by_round = defaultdict(list)
    for (r, c), n in counts.items():
        by_round[r].append((c, n))
    out = []
    for r, items in by_round.items():
        items.sort(key=lambda x: (-x[1], x[0].encode()))
        for i, (c, n) in enumerate(items[:k]):
            out.append((r, i + 1, c, n))
    return out


def clip_rotation(winners, cat, seed="42"):
    wins = defaultdict(int)
    out = {}
    for r, rank, c, _ in sorted(winners, key=lambda w: w[0]):
        d = wins[c]
        wins[c] += 1
        n = cat.get(c, (0, None))[0] if c in cat else None
        if n is None or n < 1:
            out[(r, rank)] = (c, None)
            continue
        m = d // n
        order = sorted(range(1, n + 1), key=lambda i: hashlib.md5(
            f"{seed}:{c}:{m}:{i}".encode()).hexdigest())
        out[(r, rank)] = (c, order[d % n])
    return out


def chart_snapshots(vote_rows, tick=5_000, reset=30_200):
    counts = defaultdict(int)
    for v in vote_rows:
        t = v["created_at_ms"]
        if t is None:
            continue
        end = t - t % reset + reset
        T = t - t % tick + tick
        while T <= end:
            counts[(T, v["category"])] += 1
            T += tick
    return counts


# Users -----------------------------------------------------------------------

def order_key(t):
    ca, tid = t["created_at_ms"], t["tweet_id"]
    return (ca is not None, ca or 0, tid is not None, tid or 0, t["partition"], t["offset"])


def user_activity(tweets):
    by_user = defaultdict(list)
    for t in tweets.values():
        if t["screen_name"] is not None:
            by_user[t["screen_name"]].append(t)
    out = {}
    for u, ts in by_user.items():
        ts.sort(key=order_key)
        out[u] = {"last_img": ts[-1]["image_url"], "first_img": ts[0]["image_url"],
                  "count": len(ts)}
    return out


def count_changelog(tweets, interval=5_000):
    per = defaultdict(int)
    for t in tweets.values():
        if t["screen_name"] is not None and t["created_at_ms"] is not None:
            ms = t["created_at_ms"]
            per[(t["screen_name"], ms - ms % interval + interval)] += 1
    out = {}
    running = defaultdict(int)
    for (u, end) in sorted(per, key=lambda x: (x[0], x[1])):
        running[u] += per[(u, end)]
        out[(end, u)] = running[u]
    return out


# SQL analytics -----------------------------------------------------------------

def raw_stream(rows):
    out = {}
    for key, r in records(rows).items():
        v = r["value"]
        if v is None:
            continue
        try:
            text = v.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if text == "":
            continue
        try:
            obj = first_object(text)
        except (ValueError, RecursionError):
            continue
        if not isinstance(obj, dict):
            continue
        ok = True
        for f in ("CreatedAt", "Id"):
            x = obj.get(f)
            if x is None:
                continue
            if isinstance(x, bool) or not (isinstance(x, int)
                                           or (isinstance(x, str) and DIGITS.match(x))):
                ok = False
        if not ok:
            continue

        def as_text(name):
            x = obj.get(name)
            return x if x is None or isinstance(x, str) else written(text, name)

        out[key] = {"CreatedAt": _num(obj.get("CreatedAt")), "Id": _num(obj.get("Id")),
                    "Text": as_text("Text"), "User": as_text("User"),
                    "record_ts": r["timestamp"]}
    return out


def written(text, name):
    """The JSON text of a member of the payload's object, character by character."""
    decoder, space = json.JSONDecoder(strict=False), re.compile(r"[\s,:]*")
    at = text.index("{") + 1
    while True:
        key, end = decoder.raw_decode(text, space.match(text, at).end())
        start = space.match(text, end).end()
        at = decoder.raw_decode(text, start)[1]
        if key == name:
            return text[start:at]


def author_field(user_text, name):
    if user_text is None:
        return None
    try:
        obj = json.loads(user_text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return _str(obj.get(name)) if not isinstance(obj.get(name), (dict, list)) else \
        json.dumps(obj.get(name), separators=(",", ":"))


def fans_asof(raw, flag_word="melody", threshold=5):
    by_user = defaultdict(list)
    for (p, o), r in raw.items():
        sn = author_field(r["User"], "ScreenName")
        if sn is None:
            continue
        by_user[sn].append((r["CreatedAt"], r["Id"], p, o, r["Text"]))
    out = {}
    for u, rows in by_user.items():
        rows.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or 0,
                                 x[2], x[3]))
        best, n = None, 0
        for pos, row in enumerate(rows, start=1):
            if row[4] is not None and flag_word in row[4] and pos > threshold:
                best, n = pos, n + 1
        if n:
            out[u] = (best, n)
    return out
