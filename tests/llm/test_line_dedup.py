"""Every line in a run of enough words that occurs earlier goes; all others stay."""

import random

from kessler.llm.line_dedup import drop_repeated_lines, window_hashes, windows

SCHEMA = "doc_id long, text string, runs string, source string"


def slow_dedup(rows, min_words):
    """Marks lines by comparing every run of lines with every earlier place."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = text.split("\n")
        counts = [len(x.split()) for x in lines]
        gone = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(counts[a : b + 1]) >= min_words:
                    key = tuple(lines[a : b + 1])
                    first = seen.setdefault(key, (doc_id, a, b))
                    if first[0] != doc_id or a > first[2]:
                        gone |= set(range(a, b + 1))
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_matches_comparison_of_all_runs(spark):
    # Invented lines, some of them common to many texts.
    rng = random.Random(11)
    lines = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.choice([0, 1, 4, 9, 14]))) for _ in range(40)]
    passages = [[rng.choice(lines) for _ in range(4)] for _ in range(5)]
    rows = []
    for i in range(90):
        text = []
        for _ in range(rng.randrange(1, 5)):
            text += rng.choice(passages) if rng.random() < 0.4 else [f"own {i} {rng.random()}"]
        rows.append((i * 3, "\n".join(text)))
    df = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    got = drop_repeated_lines(df, min_words=12)
    assert got.columns == ["doc_id", "text", "runs", "source", "dropped_lines"]
    got = {r.doc_id: r for r in got.collect()}
    assert {d: r.text for d, r in got.items()} == slow_dedup(rows, 12)
    assert sum(r.dropped_lines for r in got.values()) > 20


def test_odd_rows(spark):
    long_line = "word " * 60
    rows = [(1, long_line + "\nend"), (2, long_line), (2, long_line), (None, long_line + "\nmine"), (4, None), (5, ""), (6, "short\nshort"),
            (7, "z " * 200_000)]
    df = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    got = sorted(((r.doc_id or 0, r.text, r.dropped_lines) for r in drop_repeated_lines(df).collect()), key=str)
    assert got == sorted(
        [(1, long_line + "\nend", 0), (2, "", 1), (2, "", 1), (0, "mine", 1), (4, None, 0), (5, "", 0), (6, "short\nshort", 0), (7, "z " * 200_000, 0)],
        key=str,
    )
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_window_hashes_depend_on_the_lines_alone():
    rng = random.Random(4)
    text = "\n".join(rng.choice(["", "", "a b", "c", "d e f g"]) for _ in range(3000))
    hashes, first, last = windows(text, 5)
    least, contents = window_hashes(hashes, first, last)
    assert least.tolist() == [a + int(hashes[a : b + 1].argmin()) for a, b in zip(first, last)]
    by_lines, by_content = {}, {}
    for a, b, content in zip(first, last, contents):
        lines = hashes[a : b + 1].tobytes()
        assert by_lines.setdefault(lines, content) == content
        assert by_content.setdefault(content, lines) == lines
    assert len(by_lines) < len(first)


def test_long_documents_with_many_lines(spark):
    # Invented texts: one with many blank lines, and one with many lines that a later one repeats in part.
    blank = "\n" * 300_000 + "word " * 60
    lines = [f"{i} " * 10 for i in range(60_000)]
    later = ["new"] + lines[:40_000] + ["between"] + lines[50_000:]
    rows = [(1, blank), (2, "\n".join(lines)), (3, "\n".join(later)), (4, blank + "\nend")]
    df = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    got = {r.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert got[1].text == blank and got[2].dropped_lines == 0
    assert got[3].text == "new\nbetween" and got[3].dropped_lines == 50_000
    assert got[4].text == "end"
