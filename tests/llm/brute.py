"""Plain definitions of what the operators return, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated five-word windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def shingles(text: str | None, size: int = 5) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def components(texts: dict[int, str | None], percent: int = 85, size: int = 5) -> dict[int, tuple[int, int]]:
    """Size of the shingle set and smallest linked id, by id."""
    sets = {k: shingles(v, size) for k, v in texts.items()}
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    by_shingle = defaultdict(list)
    for k in sorted(sets):
        near = Counter(other for s in sets[k] for other in by_shingle[s])
        for other, common in near.items():
            if 100 * common >= percent * (len(sets[k]) + len(sets[other]) - common):
                low, high = sorted((root(k), root(other)))
                parent[high] = low
        for s in sets[k]:
            by_shingle[s].append(k)
    return {k: (len(sets[k]), root(k)) for k in texts}


def without_repeats(texts: list[str | None], window: int = 35) -> list[tuple[int, int, str]]:
    """Words, removed words and the rest of each text."""
    words = [WORD.findall(t or "") for t in texts]
    windows = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if windows[tuple(w[i : i + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind and end of secrets by form."""
    text = text or ""
    name = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
    assign = re.compile(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def notices(text: str | None) -> tuple[int, list[int], str]:
    """Words, places of base phrases, and their labels."""
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    hits = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases.items()
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    return len(words), [i for i, _ in hits], ",".join(sorted({label for _, label in hits}))


def record_hash(values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def folded(hashes: list[str]) -> tuple[str, list[str]]:
    """The root above these nodes, and for each node its siblings on the way there."""
    siblings, members = [""] * len(hashes), [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        above, above_members = [], []
        for begin in range(0, len(hashes), 8):
            run = hashes[begin : begin + 8]
            for i, below in enumerate(members[begin : begin + 8]):
                for leaf in below:
                    siblings[leaf] += "".join(run[:i] + run[i + 1 :])
            above.append(digest("".join(run)))
            above_members.append([leaf for below in members[begin : begin + 8] for leaf in below])
        hashes, members = above, above_members
    return hashes[0], siblings


def manifest(rows: list[dict]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof`` of each row, in order of group, id and hash."""
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append((row["doc_id"] is not None, row["doc_id"] or 0, record_hash(row[f] for f in fields), row["doc_id"]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [folded([leaf[2] for leaf in sorted(groups[name])]) for name in names]
    root, above = folded([tree[0] for tree in trees])
    return [
        (leaf[3], leaf[2], subroot, root, digest(path + upper))
        for name, (subroot, paths), upper in zip(names, trees, above)
        for leaf, path in zip(sorted(groups[name]), paths)
    ]
