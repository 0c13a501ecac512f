"""Periodic runs against brute force."""

import random

import pytest

from stratum.llm.runs import find_runs, lyndon_lengths, text_runs


def brute_runs(words, least):
    """Every longest stretch that equals itself one period on, without those of a smaller period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start:i + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least, 2 * period) and not smaller:
                found.append((start, len(run), period))
            i += i == start
    return sorted(found)


def sequences():
    """Made-up word sequences over few words, half of them with a repeated part."""
    rng = random.Random(5)
    for _ in range(3000):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.5 and words:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = words[:start] + (words[start:start + period] * len(words))[:len(words) - start]
        yield words


def test_lyndon_lengths_reach_the_next_smaller_suffix():
    for words in sequences():
        ranks = [sorted(set(words)).index(word) for word in words]
        want = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) - i for i in range(len(ranks))]
        assert lyndon_lengths(ranks) == want


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    for words in sequences():
        assert text_runs([word.encode() for word in words], least) == brute_runs(words, least)


def test_find_runs_reports_and_collapses(spark):
    verse = "one two three four five six "
    texts = [(1, "so " + verse * 3 + "end"), (1, "so " + verse * 3 + "end"), (2, None), (3, ""), (4, " \n\t"), (5, "é\x0b漢 " * 6 + "x"),
             (None, "no words come again here"), (6, "la " * 200_000)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, runs string, n_words string")
    rows = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    song = (1, 20, [(1, 18, 6)], "so one two three four five six end")
    assert sorted(rows, key=str) == sorted([
        song, song, (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 13, [(0, 12, 2)], "é 漢 x"),
        (None, 5, [], "no words come again here"), (6, 200_000, [(0, 200_000, 1)], "la")], key=str)
    assert find_runs(docs.limit(0)).count() == 0
