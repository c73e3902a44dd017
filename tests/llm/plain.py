"""Plain versions of some operations, written for short inputs, to compare results with."""

import re
from hashlib import sha256

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hit_words(text, items, size=10):
    """(words, words in a window of an item, ids of the items with such windows)."""
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall((item_text or "").translate(LOWER))
        n = min(size, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def hash_of(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return hash_of(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """(root, proof of each leaf as (before, after) pairs)."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, k in enumerate(at):
            sibling = leaves[k ^ 1] if k ^ 1 < len(leaves) else ""
            proofs[i].append((sibling, "") if k % 2 else ("", sibling))
            at[i] = k // 2
        leaves = [hash_of(*leaves[k:k + 2]) for k in range(0, len(leaves), 2)]
    return leaves[0], proofs


def repaired(rows):
    """Columns of a repaired conversation from its (turn, role, text) rows in order, all of them known."""
    states = {"": (0, "", [])}  # last role's initial -> cheapest repair so far
    blank = duplicate = truncated = 0
    seen = set()
    follows = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    names = {"u": "user", "a": "assistant"}

    def better(options):
        best = {}
        for state, option in options:
            best[state] = min(best.get(state, option), option)
        return best

    def with_inserts(states):
        for _ in range(3):
            states = better([*states.items(), *((r, (cost + 2, audit + "I", [*lines, f"{names[r]}:"])) for state, (cost, audit, lines) in states.items() for r in "ua" if (state, r) in follows)])
        return states

    for _, role, text in rows:
        fault = "blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(" \t\n\x0b\f\r")[-1] not in ".!?" else ""
        seen.add((role, text))
        blank, duplicate, truncated = blank + (fault == "blank"), duplicate + (fault == "duplicate"), truncated + (fault == "truncated")
        options = []
        for state, (cost, audit, lines) in with_inserts(states).items():
            options.append((state, (cost + 3, audit + "D", lines)))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if (state, role[:1]) in follows:
                    options.append((role[:1], (cost + extra, audit + "K", [*lines, f"{role}:{text}"])))
                options += [(r, (cost + 2 + extra, audit + "R", [*lines, f"{names[r]}:{text}"])) for r in "ua" if (state, r) in follows]
        states = better(options)
    cost, audit, lines = min(option for state, option in with_inserts(states).items() if state in ("", "a"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, blank, duplicate, truncated, illegal, cost, audit, hash_of("\n".join(lines))
