"""Language identification in two steps: the family first, then the language within it.

A text is first given to a language family by one-against-the-rest logistic
regressions. Within a family, whose members share letters and word parts, a
linear support vector machine for each pair of languages votes.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import load, map_texts, sample_of
from microsurvey.llm.linear import char_ngrams, fit, probability, unit

# Closely related languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he"),
    "indo_aryan": ("hi", "bn", "mr", "ur", "pa", "gu", "ne"),
}
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
SIZES = (1, 2, 3)
SAMPLE_ROWS = 2000


def features(text: str | None) -> np.ndarray | None:
    """Character n-grams of the text's letters, with word boundaries; none without a letter."""
    words = LETTERS.findall((text or "").lower())
    return unit(char_ngrams(f" {' '.join(words)} ", SIZES)) if words else None


class Model:
    """Weights of the family classifiers and of the pairwise ones, side by side."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
        known = sorted(set(languages))
        self.members: dict[str, list[str]] = {}
        for language in known:
            self.members.setdefault(family_of.get(language, language), []).append(language)
        self.families = list(self.members)
        self.pairs = [pair for members in self.members.values() for pair in combinations(members, 2)]
        family = np.array([family_of.get(language, language) for language in languages])
        columns = [fit(x, family == f, hinge=False, steps=250) for f in self.families]
        for a, b in self.pairs:
            rows = (languages == a) | (languages == b)
            columns.append(fit(x[rows], languages[rows] == a, hinge=True))
        self.weights = np.stack(columns)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language and a score from 0 to 1: the family's share times the mean support of the pairs won."""
        scores = self.weights[:, :-1] @ x + self.weights[:, -1]
        odds = probability(scores[: len(self.families)])
        best = int(odds.argmax())
        members = self.members[self.families[best]]
        share = float(odds[best] / odds.sum()) if len(self.families) > 1 else 1.0
        if len(members) == 1:
            return members[0], share
        votes = dict.fromkeys(members, 0.0)
        support = dict.fromkeys(members, 0.0)
        for (a, b), score in zip(self.pairs, scores[len(self.families) :]):
            if a in votes:
                p = float(probability(4 * score))
                votes[a if score > 0 else b] += 1
                support[a], support[b] = support[a] + p, support[b] + 1 - p
        winner = max(members, key=lambda m: (votes[m], support[m]))
        return winner, share * support[winner] / (len(members) - 1)


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit the classifiers on about ``sample_rows`` rows of ``doc_id``, ``text`` and ``lang``, spread over the languages.

    Rows without a language or a letter teach nothing; with no row left there
    is no model. Only the sample's n-gram counts reach the driver.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = [(lang, min(1.0, sample_rows / len(sizes) / count)) for lang, count in sizes.items()]
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(share)) for lang, share in shares))
    rows = sample_of(labelled, "doc_id", share)

    def start():
        return lambda lang, text: (lang, None if (x := features(text)) is None else x.astype(np.float16).tobytes())

    made = map_texts(rows.select("lang", "text"), "lang string, x binary", start).where("x is not null").toPandas()
    if made.empty:
        return None
    made = made.sort_values(["lang", "x"])  # the same rows in the same order give the same model
    return Model(np.stack([np.frombuffer(x, np.float16) for x in made.x]).astype(np.float32), made.lang.to_numpy(str))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there is no model. Repeated rows are answered each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def one(doc_id: int, text: str | None) -> tuple:
            x = features(text) if model else None
            return (doc_id, UNDETERMINED, 0.0) if x is None else (doc_id, *model.predict(x))

        return one

    return map_texts(documents.select("doc_id", "text"), "doc_id long, lang_pred string, score double", start)


def held_out() -> Column:
    """A fixed quarter of the documents, by the checksum of their number, that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every stored document, and whether it was held out from learning."""
    documents = load(spark, data_dir, "documents")
    found = identify(documents, learn(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
