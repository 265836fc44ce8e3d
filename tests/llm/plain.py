"""Plain versions of the corpus operators, one row at a time, to compare results with."""

from __future__ import annotations

import random
import re
from itertools import combinations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node of each node's component."""
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def near_copies(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Per document, the size of its set and its component."""
    sets = {d: shingles(t) for d, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = components(list(sets), links)
    return {d: (len(sets[d]), found[d]) for d in sets}


def benchmark_hits(text: str | None, items: list[tuple[str | None, str | None]], size: int = 10) -> tuple[int, int, list[str]]:
    """Words, words inside a benchmark window, and the items with such windows."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        windows = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


def without_repeats(texts: dict[int, str], least: int = 20) -> dict[int, str]:
    """The texts without runs of ``least`` and more words in sentences that stand earlier, by id and place."""
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        units = re.findall(r".*?(?:(?<=[.!?])\s|\n|\Z)", texts[doc_id], re.S)
        run, out = [], []
        for unit in [*filter(None, units), None]:
            words = tuple(re.findall(r"[0-9a-z]+", unit.lower())) if unit is not None else None
            if words in seen or words == ():
                run.append((unit, len(words)))
                continue
            out += [] if sum(n for _, n in run) >= least else [u for u, _ in run]
            run = []
            if words:
                seen.add(words)
                out.append(unit)
        kept[doc_id] = "".join(out)
    return kept


def made_up_text(r: random.Random, n_words: int, vocabulary: int = 400) -> str:
    """Random words with sentence ends and line breaks."""
    return "".join(f"w{r.randrange(vocabulary)}{r.choice((' ', ' ', ' ', ' ', '. ', chr(10)))}" for _ in range(n_words))
