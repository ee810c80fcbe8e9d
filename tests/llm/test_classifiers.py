"""Language identification and quality rules: held-out accuracy, plain counts, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from microsurvey.llm import language, quality

# Made-up prose: frequent words of each language in random order.
WORDS = {
    "en": "the of and to in that with from which there would their house water light",
    "de": "der die und nicht eine mit auf werden schon durch haus wasser licht zwischen",
    "fr": "le les des une dans pour avec nous leur cette maison eau lumière toujours",
    "es": "el los las una para con como pero más esta casa agua luz siempre",
}


def prose(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, prose(lang, 40, i), lang, "extra") for i, lang in enumerate([*WORDS] * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_of_unseen_texts(spark, labelled):
    model = language.learn(labelled)
    unseen = [(1000 + i, prose(lang, 15, 1000 + i), lang) for i, lang in enumerate([*WORDS] * 10)]
    found = language.identify(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert all(got[i][0] == lang and 0 <= got[i][1] <= 1 for i, _, lang in unseen)


def test_texts_without_letters_are_undetermined(spark, labelled):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 34"), (3, "12 !? 34")], "doc_id long, text string")
    found = language.identify(odd, language.learn(labelled))
    assert [(r["lang_pred"], r["score"]) for r in found.collect()] == [("und", 0.0)] * 4
    assert language.learn(labelled.limit(0)) is None
    assert language.identify(labelled.select("doc_id", "text"), None).where("lang_pred <> 'und'").isEmpty()


def plain_counts(text: str) -> tuple:
    """The statistics counted the slow way."""
    words, blank = [], " \t\n\v\f\r"
    for piece in "".join(" " if c in blank else c for c in text).split(" "):
        words += [piece] if piece else []
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if line.strip(blank):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated)


def test_statistics_match_plain_counting(spark):
    pick = random.Random(2)
    texts = ["", " \n\t", "a b c a b c", "x\n x\nx\n\nx", "a\x1cb\x85c\xa0d é|é"]
    texts += ["".join(pick.choices("ab c\n\t#|é", k=pick.randrange(200))) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, None)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), None).collect()
    for r in found:
        text = texts[r["doc_id"]] if r["doc_id"] >= 0 else ""
        counts = plain_counts(text)
        assert tuple(r)[1:6] == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r["kept"] == (not r["base_failed"])


def test_the_classifier_separates_unseen_documents(spark):
    def document(i: int, good: bool) -> str:
        text = " ".join(f"{w}{i % 7}" if k % 9 == 0 else w for k, w in enumerate(prose("en", 80, i).split()))
        return text if good else text.replace(" ", "%%% $$ ")

    rows = [(i, document(i, i % 3 > 0)) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(500, None)], "doc_id long, quality int")
    model = quality.learn(documents, labels)
    unseen = quality.judge(documents.where("doc_id >= 200"), model, min_probability=0.5).collect()
    assert all((r["p_good"] > 0.5) == (r["doc_id"] % 3 > 0) for r in unseen)
    kept = quality.keep_good(documents, model)
    assert kept.columns == documents.columns and kept.where("doc_id % 3 = 0").isEmpty()
    assert quality.learn(documents, labels.where("quality = 1")) is None
