import random
import re

from claimflow.llm.line_dedup import common_blocks, delete_shared_lines, patience


def sentences(draw, n):
    return [" ".join(draw.choices([f"w{i}" for i in range(3000)], k=draw.randrange(1, 15))).capitalize() + "." for _ in range(n)]


def test_patience_keeps_the_common_order():
    assert patience([(0, 5), (1, 6), (2, 0), (3, 7), (4, 7)]) == [(0, 5), (1, 6), (3, 7)]
    assert patience([(0, 0), (1, 0), (0, 1), (1, 1)]) == [(0, 0), (1, 1)]
    assert patience([]) == []


def test_common_blocks():
    assert common_blocks([(3, 5, 10), (4, 6, 11), (9, 9, 20)]) == [(3, 6), (9, 9)]
    # The second half stands first there.
    assert sorted(common_blocks([(0, 1, 5), (1, 2, 6), (2, 3, 7), (8, 9, 0), (9, 10, 1)])) == [(0, 3), (8, 10)]
    repeated = common_blocks([(i, i + 4, 0) for i in range(30_000)])
    assert {i for a, b in repeated for i in range(a, b + 1)} == set(range(30_004))


def deleted_words(rows, least=20):
    """Words that stand in a run of lines of ``least`` words or more that an earlier document has too."""
    lines = {}
    for key, text in rows:
        parts, held = re.findall(r"[^.!?\n]*[.!?\n]?", text), []
        for part in parts:
            words = part.split()
            if held and len(held[-1]) < 4:
                held[-1] += words
            elif words:
                held.append(words)
        lines[key] = held
    runs = lambda held: ((i, j) for i in range(len(held)) for j in range(i + 1, len(held) + 1) if sum(map(len, held[i:j])) >= least)
    spelled = lambda held, i, j: " ".join(w for words in held[i:j] for w in words)
    out, seen = {}, set()
    for key in sorted(lines):
        held, gone, own = lines[key], set(), set()
        for i, j in runs(held):
            own.add(spelled(held, i, j))
            if spelled(held, i, j) in seen:
                gone.update(range(i, j))
        out[key] = sum(len(held[i]) for i in gone)
        seen |= own
    return out


def test_deletes_what_comparing_all_runs_finds(spark, texts):
    draw = random.Random(12)
    passages = [" ".join(draw.choices([f"w{i}" for i in range(200)], k=draw.randrange(4, 9))) + "." for _ in range(60)]
    rows = []
    for key in range(60):
        at = draw.randrange(50)
        some = [*passages[at : at + draw.randrange(9)], *draw.sample(passages, 3), *passages[at : at + 4]]
        rows.append((key, draw.choice([" ", "\n"]).join(some)))
    got = {r.doc_id: r.n_deleted for r in delete_shared_lines(texts(rows)).collect()}
    assert got == deleted_words(rows) and sum(map(bool, got.values())) > 20


def test_later_copies_of_passages_go(spark, texts):
    draw = random.Random(4)
    shared, other, a, b = (sentences(draw, n) for n in (12, 12, 9, 9))
    common = "This short line is everywhere."
    rows = [
        (5, " ".join([*a, *shared, common])),
        (7, "\n".join([common, *b[:4], *shared, *b[4:]])),
        (9, " ".join(shared)),
        (11, " ".join([*b[:4], *other])),
        (12, " ".join([*other, "É é. " * 4000])),
        (13, None),
        (14, ""),
        (14, common),
        (None, " ".join([*other, "tail of a text without a key that stays"])),
    ]
    got = sorted(((r.doc_id or 99, r.text, r.n_deleted, r.earlier) for r in delete_shared_lines(texts(rows)).collect()), key=str)
    kept = {k: (t, n, e) for k, t, n, e in got}
    assert len(got) == len(rows) and kept[5] == (rows[0][1], 0, None)
    assert kept[9][0] == "" and kept[9][2] == [5]
    assert all(s in kept[7][0] for s in [common, *b[:3]]) and not any(s in kept[7][0] for s in shared[2:-2]) and kept[7][2] == [5]
    assert not any(s in kept[12][0] for s in other[2:-2]) and kept[12][0].endswith("É é. ") and kept[12][2] == [11]
    assert kept[13][0] is None and "stays" in kept[99][0] and 11 in kept[99][2]
    assert delete_shared_lines(texts(rows[:0])).count() == 0


def test_copies_go_whole_though_others_have_their_lines(spark, texts):
    draw = random.Random(8)
    passage = [" ".join(draw.choices([f"w{i}" for i in range(3000)], k=n)) + "." for n in (9, 19, 5, 5, 12, 8, 19, 4, 6, 15)]
    others = [(i, " ".join([*sentences(draw, 3), "These words stand before it.", line, *sentences(draw, 3)])) for i, line in enumerate(passage[::2])]
    rows = [*others, (20, " ".join(passage)), (21, "\n".join(passage)), (22, " ".join(passage[5:] + passage[:5])), (23, " ".join(["This one is new here.", *passage[1:4]]))]
    got = {r.doc_id: r for r in delete_shared_lines(texts(rows)).collect()}
    assert all(got[i].n_deleted == 0 for i in (*range(5), 20))
    assert [got[i].text.strip() for i in (21, 22, 23)] == ["", "", "This one is new here."]
    assert [got[i].earlier for i in (21, 22, 23)] == [[20]] * 3
