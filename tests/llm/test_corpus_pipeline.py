"""Stages keep and drop the right documents."""

import pytest

import corpus_pipeline
from claimflow.session import fresh_dir, join_path
from corpus_pipeline import first_copies_of_lines, known_languages, one_of_each_group, uncontaminated

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house of this and that which there would with have from where three"
PASSAGE = " ".join(f"item{i}" for i in range(30)) + "."


@pytest.fixture
def folder(spark):
    """Writes the tables that the stages read, and returns their folder and the documents."""

    def build(rows, items=((1, PASSAGE),)):
        root = fresh_dir(spark, "test_pipeline")
        docs = spark.createDataFrame([(k, t, lang, "made", len(t or "")) for k, t, lang in rows], DOCUMENTS)
        docs.write.parquet(join_path(root, "documents.parquet"))
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(join_path(root, "benchmark.parquet"))
        return root, docs

    return build


def keys(docs):
    return sorted(r.doc_id for r in docs.collect())


def test_near_copies_with_a_few_other_words_go(spark, texts):
    words = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(words))
    # Two other words leave 81 percent of the five-word shingles in common, three leave 73 percent.
    rows = [(1, " ".join(words)), (2, changed(30, 60)), (3, changed(20, 45, 70)), (4, "something else altogether in this text")]
    assert sorted(r.doc_id for r in one_of_each_group(spark, texts(rows), "").collect()) == [1, 3, 4]


def test_each_stage_drops_only_what_it_is_for(spark, folder):
    plain = [(i, f"{ENGLISH} number {i}", "en") for i in range(20)]
    odd = [(50, None, "en"), (51, "12 34 !", "en"), (52, PASSAGE, "en"), (53, f"{PASSAGE} New words are here now.", "en"), (54, f"{ENGLISH} " * 40 + "the of", None)]
    root, docs = folder(plain + odd)
    assert keys(known_languages(spark, docs, root)) == [*range(20), 52, 53, 54]
    lines = {r.doc_id: r for r in first_copies_of_lines(spark, docs, root).collect()}
    assert lines[52].text == PASSAGE and lines[53].text.strip() == "New words are here now." and lines[53].n_chars == len(lines[53].text)
    assert lines[50].text is None and lines[3].text == plain[3][1]
    assert keys(uncontaminated(spark, docs, root)) == [*range(20), 50, 51, 54]


def test_all_stages(spark, folder):
    rows = [(i, " ".join(f"{ENGLISH} w{i} x{j}" for j in range(i + 1)), "en") for i in range(12)]
    root, _ = folder([*rows, (90, rows[5][1], "en"), (91, PASSAGE, "en"), (92, None, "en")])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(got) <= set(range(12)) and {0, 5} <= set(got)
    assert got[5].text == rows[5][1] and got[5].n_tokens == len(got[5].tokens.split(","))
    empty, _ = folder([], items=())
    assert corpus_pipeline.run(spark, empty).count() == 0
