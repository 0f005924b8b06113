"""Language identification in two steps: the language family first, then the language within it.

A text is described by its character pairs and triples, hashed to a fixed number of
columns. A logistic regression picks the family; within a family, one linear support
vector machine for each pair of languages votes, so that closely related languages are
told apart by what separates just these two. The models are trained with numpy on a
bounded, balanced sample of labelled rows; every row's whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.linear import fit_softmax, fit_svm, fit_temperature, sigmoid, softmax, with_bias

UNKNOWN = "und"
COLUMNS = 2048
#: Families of common languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "mr", "ne", "bn", "ur", "pa", "gu"],
}


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint64)


def profile(text: str) -> np.ndarray | None:
    """Square roots of the shares of hashed character pairs and triples; None without a letter."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]]).astype(np.uint64)
    codes = codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)]  # one space for a run of them
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + codes[2:]
    hashed = np.concatenate([pairs * np.uint64(0xFF51AFD7ED558CCD), triples * np.uint64(0xC4CEB9FE1A85EC53)])
    counts = np.bincount((hashed >> np.uint64(53)).astype(np.int64), minlength=COLUMNS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    #: The index of each language's family.
    family: np.ndarray
    family_weights: np.ndarray
    family_temperature: float
    #: Pairs of languages of one family, and the weights of their machines, a column each.
    pairs: list[tuple[int, int]]
    pair_weights: np.ndarray
    pair_temperature: float

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        """One column per language: its family's probability times its share of the votes there."""
        x = with_bias(profiles)
        families = softmax(x @ self.family_weights * self.family_temperature)
        votes = np.full((len(x), len(self.languages)), 1e-9)
        for (a, b), margin in zip(self.pairs, (x @ self.pair_weights).T, strict=True):
            share = sigmoid(margin * self.pair_temperature)
            votes[:, a] += share
            votes[:, b] += 1 - share
        result = np.zeros_like(votes)
        for f in range(families.shape[1]):
            own = np.flatnonzero(self.family == f)
            best = votes[:, own] ** len(own)
            result[:, own] = families[:, [f]] * best / best.sum(axis=1, keepdims=True)
        return result


def train(profiles: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit the family classifier and the pairwise machines; a fifth of the rows sets the temperatures."""
    languages = sorted(set(labels))
    classes = np.searchsorted(languages, labels)
    family_of = {language: family for family, members in FAMILIES.items() for language in members}
    names = [family_of.get(language, language) for language in languages]
    family = np.searchsorted(sorted(set(names)), names)
    held = np.arange(len(labels)) % 5 == 4
    x = with_bias(profiles)
    family_weights = fit_softmax(profiles[~held], family[classes[~held]], family.max() + 1)
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    weights, margins, first = [np.zeros((x.shape[1], 0))], [np.zeros(0)], [np.zeros(0, dtype=int)]
    for a, b in pairs:
        own = (classes == a) | (classes == b)
        w = fit_svm(profiles[own & ~held], np.where(classes[own & ~held] == a, 1, -1).astype(np.float32))
        weights.append(w[:, None])
        margins.append(x[own & held] @ w)
        first.append((classes[own & held] == a).astype(int))
    both = np.concatenate(margins)
    return LanguageModel(
        languages, family, family_weights, fit_temperature(x[held] @ family_weights, family[classes[held]]),
        pairs, np.hstack(weights), fit_temperature(np.stack([np.zeros_like(both), both], axis=1), np.concatenate(first)),
    )


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 600) -> LanguageModel:
    """Train on at most per_language rows of each language, chosen by a hash of their id.

    Rows without a language or a letter teach nothing; from nothing else comes a model that
    knows no language. Only hashed profiles reach the driver.
    """
    order = F.xxhash64(id_col)
    ranked = labelled.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, F.row_number().over(Window.partitionBy(lang_col).orderBy(order, id_col)).alias("rank")
    )
    chosen = ranked.where(F.col("rank") <= per_language).select(id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, p) for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True) if (p := profile(text or "")) is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in rows], pa.string()), pa.array([p.tobytes() for _, p in rows], pa.binary())], ["lang", "profile"]
            )

    # the sample is bounded by per_language, so it can be broadcast
    sample = labelled.join(F.broadcast(chosen), id_col, "left_semi").where(F.col(lang_col).isNotNull())
    rows = sample.select(text_col, F.col(lang_col).cast("string")).mapInArrow(run, "lang string, profile binary").collect()
    if not rows:
        nothing = np.zeros((COLUMNS + 1, 0))
        return LanguageModel([], np.zeros(0, dtype=int), nothing, 1.0, [], nothing, 1.0)
    rows.sort(key=lambda r: (crc32(r.profile), r.lang))
    return train(np.stack([np.frombuffer(r.profile, dtype=np.float32) for r in rows]), [r.lang for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """docs with the predicted language of each row's whole text and its probability.

    The language is "und", with score 0, for a text that is NULL or has no letter, and NULL
    with score 0 for any other text if the model knows no language. Columns of docs named
    like the two new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in (lang_name, score_name)]

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            language, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            for start in range(0, len(texts), 500):
                found = [(i, p) for i, text in enumerate(texts[start : start + 500], start) if text and (p := profile(text)) is not None]
                at = [i for i, _ in found]
                if found and not model.languages:
                    language[at] = None
                elif found:
                    chances = model.probabilities(np.stack([p for _, p in found]))
                    language[at] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
                    score[at] = chances.max(axis=1)
            yield pd.DataFrame({"language": language, "score": score})

    return docs.select(*kept, predict(text_col).alias("_found")).select(
        *kept, F.col("_found.language").alias(lang_name), F.col("_found.score").alias(score_name)
    )
