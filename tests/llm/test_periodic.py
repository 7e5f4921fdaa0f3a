"""Runs of repeated words, compared with a search over every start and period."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.periodic import collapse, find_runs, lyndon_lengths, periodic_runs

letters = st.integers(1, 4).flatmap(lambda n: st.lists(st.sampled_from([b"a", b"b", b"c", b"d"][:n]), max_size=40))
repeated = st.tuples(letters, letters.filter(len), st.integers(1, 9), letters).map(lambda t: t[0] + t[1] * t[2] + t[3])


def every_run(words, least_words, least_repeats):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=400, deadline=None)
@given(st.one_of(letters, repeated))
def test_runs_equal_a_full_search(words):
    assert find_runs(words) == every_run(words, 6, 4)
    assert find_runs(words, 2, 3) == every_run(words, 2, 3)


@settings(max_examples=300, deadline=None)
@given(letters)
def test_lyndon_lengths_end_at_the_next_smaller_suffix(words):
    expected = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]
    assert lyndon_lengths(words) == expected


def test_texts_with_odd_values(spark):
    texts = [None, "", " \n\t", "one two three", "go go go go go go", "a b " * 5 + "a c", "say\n" * 3000 + "é é é é é é"]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(4, texts[4], None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = periodic_runs(documents).orderBy("doc_id").collect()
    assert [[tuple(run) for run in row.runs] for row in got] == [
        [], [], [], [], [(0, 6, 1)], [(0, 6, 1)], [(0, 11, 2)], [(0, 3000, 1), (3000, 6, 1)],
    ]
    assert [row.collapsed for row in got] == ["", "", "", "one two three", "go", "go", "a b c", "say é"]
    assert periodic_runs(documents.limit(0)).count() == 0


def test_overlapping_runs_keep_words_outside_repetitions():
    words = b"x y y y y y y x y y y y y y x y y y y y y x y y y y y y".split()
    runs = find_runs(words)
    assert runs == every_run(words, 6, 4)
    assert collapse(words, runs) == b"x y"
