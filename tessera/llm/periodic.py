"""Periodic runs: stretches of a text that repeat one passage again and again.

Every run has a Lyndon root, a passage smaller than all of its own endings,
which is the longest such passage at its place under the usual order of words
or under the reverse one. The first phase of Baier's suffix sorter groups the
suffixes of a text by exactly these passages, so one grouping under each order
lists all roots; comparing the text with itself one root further extends them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tessera.llm.batches import map_texts

PRUNING_PASSES = 4


def lyndon_lengths(letters: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes are grouped by their first letter and the groups taken from the
    largest to the smallest. Each member passes its group's word on to the
    nearest place before it that lies in a smaller group, whose own word grows
    by it. Places that grow alike move to a new group right after their old one.
    """
    size = len(letters)
    order = sorted(range(size), key=letters.__getitem__)
    slot, group, end = [0] * size, [0] * size, [0] * size
    first = 0
    for at, place in enumerate(order):
        if letters[place] != letters[order[first]]:
            first = at
        slot[place], group[place], end[first] = at, first, at + 1
    lengths = [1] * size
    smaller = list(range(size + 1))  # one further than the place it stands for; 0 is the edge
    top = size
    while top:
        first = group[order[top - 1]]
        members, top = order[first:top], first
        for place in members:
            smaller[place + 1] = place
        reached: Counter[int] = Counter()
        for place in members:
            while smaller[place] != place:
                smaller[place] = smaller[smaller[place]]
                place = smaller[place]
            reached[place] += 1
        del reached[0]
        grown = lengths[members[0]]
        for times in sorted(set(reached.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for place in (p - 1 for p, t in reached.items() if t == times):
                old = group[place]
                end[old] -= 1
                last, free = order[end[old]], slot[place]
                order[free], slot[last] = last, free
                order[end[old]], slot[place] = place, end[old]
                lengths[place] += times * grown
                moved.setdefault(old, []).append(place)
            for old, places in moved.items():
                new = end[old]
                end[new] = new + len(places)
                for place in places:
                    group[place] = new
    return lengths


def repetitive_parts(words: list[bytes], repeats: int, least: int) -> Iterator[tuple[int, list[bytes]]]:
    """Parts that can hold a run, with their places.

    In a run with ``repeats`` repetitions, every two neighbouring words stand
    side by side at least ``repeats - 1`` times.
    """
    waiting = [(0, words, 0)]
    while waiting:
        start, part, passes = waiting.pop()
        if len(part) < least:
            continue
        pairs = list(zip(part, part[1:]))
        times = Counter(pairs)
        cuts = [i for i, pair in enumerate(pairs, 1) if times[pair] < repeats - 1] if passes < PRUNING_PASSES else []
        if not cuts:
            yield start, part
            continue
        for begin, stop in zip([0, *cuts], [*cuts, len(part)]):
            if stop - begin >= least:
                waiting.append((start + begin, part[begin:stop], passes + 1))


def extend(letters: Sequence[int], start: int, period: int) -> tuple[int, int]:
    """Bounds of the stretch around ``start`` in which letters one period apart are equal."""
    stop = start + period
    while stop < len(letters) and letters[stop] == letters[stop - period]:
        stop += 1
    while start and letters[start - 1] == letters[start - 1 + period]:
        start -= 1
    return start, stop


def find_runs(words: list[bytes], least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs of a list of words as (start, length, period), in this order.

    A run can't be extended without losing its period, the smallest it has. It
    holds at least ``least_words`` words and ``least_repeats`` periods.
    """
    if least_repeats < 3:
        raise ValueError("a run must repeat three times at least")
    runs = set()
    for offset, part in repetitive_parts(words, least_repeats, least_words):
        numbers = {word: number for number, word in enumerate(dict.fromkeys(part))}
        letters = [numbers[word] for word in part]
        for ordered in (letters, [-letter for letter in letters]):
            lengths = lyndon_lengths(ordered)
            covered: dict[int, int] = {}
            for start, period in enumerate(lengths):
                following = start + period
                if (
                    following <= covered.get(period, 0)
                    or following + period > len(letters)
                    or lengths[following] != period
                    or letters[start:following] != letters[following : following + period]
                ):
                    continue
                begin, covered[period] = extend(letters, start, period)
                length = covered[period] - begin
                if length >= max(least_words, least_repeats * period):
                    runs.add((offset + begin, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(word for word, stays in zip(words, kept) if stays) if runs else b" ".join(words)


def periodic_runs(
    documents: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 6, least_repeats: int = 4
) -> DataFrame:
    """Find the runs of every text, and the text without the repetitions.

    Words are split at ASCII white space and compared as they stand. Returns
    one row per row: the id, ``runs`` with ``start`` (word number from 0),
    ``length`` and ``period`` in words, ordered by start and period, and
    ``collapsed``. Null, empty and blank texts have no runs and collapse to an
    empty text. Repeated rows stay, an empty table gives an empty result, and
    other columns are not read.
    """

    def search(texts: list[bytes]):
        split = [text.split() for text in texts]
        found = [find_runs(words, least_words, least_repeats) for words in split]
        spans = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
        return spans, [collapse(words, runs) for words, runs in zip(split, found)]

    result = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_texts(documents.select(id, text), text, lambda: search, result)
