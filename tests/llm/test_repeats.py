"""Removed repeats against a search of every window."""

import random

import numpy as np
import pyarrow as pa

from rosterflow.llm import repeats
from rosterflow.llm.repeats import equal_windows, without_repeats


def brute_force(rows, length):
    """doc_id -> remaining bytes, by a table of all windows in order."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = True
            seen.add(window)
        out[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return out


def made_up_texts():
    rng = random.Random(8)
    words = ["ab", "bä", "cde", "the", "of"]
    passages = [" ".join(rng.choices(words, k=k)) for k in (20, 30, 60, 200)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 700, "ab" * 300, passages[3], passages[3]]
    for _ in range(60):
        texts.append("".join(rng.choice([passages[rng.randrange(4)], " ".join(rng.choices(words, k=9)),
                                         passages[3][rng.randrange(90):][:rng.randrange(40, 300)]])
                             for _ in range(rng.randrange(1, 7))))
    for _ in range(20):
        copy = list(passages[3])
        for _ in range(3):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    rng.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


def test_kept_bytes_equal_a_search_of_every_window(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").repartition(5)
    got = without_repeats(docs).collect()
    want = brute_force(rows, 100)
    assert len(got) == len(rows)
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    for row in got:
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_line_in_many_surroundings_is_dealt_to_many_keys(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 20)
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    rng = random.Random(3)
    # Made-up texts around one line, some of them with the same words beside it.
    line = "".join(rng.choices("abcdefgh ", k=80))
    rows = [(i, "".join(rng.choices("abcdefgh ", k=90)) + rng.choice(["same words before ", "", "x"]) + line
             + rng.choice(["same words after it ", "", "y"]) + "".join(rng.choices("abcdefgh ", k=90))) for i in range(300)]
    rows += [(1000 + i, t) for i, t in made_up_texts()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()} == brute_force(rows, 100)

    dealt = repeats._dealt(docs.filter("doc_id < 1000"), 100).filter("kind = 0")
    assert dealt.groupBy("key").agg({"whole": "approx_count_distinct"}).agg({"approx_count_distinct(whole)": "max"}).first()[0] < 20


def test_a_task_takes_few_strings_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "GATHERED", 4000)
    taken, order = [], repeats.equal_windows
    monkeypatch.setattr(repeats, "equal_windows", lambda data, start, length: taken.append(len(start)) or order(data, start, length))
    # Two equal entries under each of 500 strings, in batches that end between the two.
    keys = np.repeat(np.arange(500), 2)
    rows = pa.RecordBatch.from_pydict({"key": keys, "doc_id": np.arange(1000), "low": np.zeros(1000, np.int32),
                                       "part": pa.array([b"".join(b"%d %d," % (k, i) for i in range(30))[:120] for k in keys], pa.binary())})
    found = [d for b in repeats._ordered((rows.slice(i, 7) for i in range(0, 1000, 7)), 100) for d in b["doc_id"].to_pylist()]
    assert sorted(found) == list(range(1, 1000, 2))
    assert sum(taken) == 21000 and max(taken) < 1500


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in without_repeats(docs).collect())
    assert got == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_radix_passes_group_equal_windows():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 2, 3000, dtype=np.uint8)
    start = np.arange(3000 - 19)
    group = equal_windows(data, start, 20)
    windows = [data[i:i + 20].tobytes() for i in start]
    for i in range(0, len(start), 7):
        same = [j for j in range(len(start)) if windows[j] == windows[i]]
        assert (group[i] == -1) == (len(same) == 1)
        assert len(same) == 1 or same == np.flatnonzero(group == group[i]).tolist()
