"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-versus-one linear support vector machines (SVMs) on hashed character n-grams. The SVM for two
closely related languages is trained on only those two, so its weights concentrate on the few n-grams that
distinguish them. Each SVM is trained in its own task on a bounded sample. Languages with no predefined family are
clustered by text similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.llm.frames import (
    map_text_batches,
    doc_id,
    held_out_flag,
    sanitized_text,
    workspace,
)
from wattyard.llm.text import to_list_array, letters_only, slice_batches, utf8_buffers

UNDETERMINED = "und"
#: Maximum number of training documents per class (language or family) for each SVM.
MAX_EXAMPLES = 1000
#: The model is shipped to every task. Each SVM takes 32 KB, and this many languages need 3,500 to 7,500 SVMs.
MAX_LANGUAGES = 500
#: Minimum cosine similarity between mean profiles for languages to be considered related.
RELATED = 0.8
_MIN_SPARE_TEXTS = 150
_CELL_BITS, _LONGEST_NGRAM = 13, 4
_COST, _EPOCHS, _TOLERANCE = 10.0, 40, 0.01

#: ISO 639-1 codes grouped by language family.
FAMILIES = {
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "dravidian": "kn ml ta te".split(),
    "finnic": "et fi".split(),
    "germanic": "af da de en fy is lb nb nl nn no sv".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "malayo-polynesian": "id jv ms su tl".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "semitic": "am ar he mt".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tr tt uz".split(),
}


def _profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a unit vector per text: the square-rooted frequencies of the hashed 1- to 4-byte n-grams of its letters."""
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(space, letters_only(texts), space, empty)
    )
    ngrams = np.zeros(len(data) + 1, np.uint32)
    ngram_hashes = []
    for shift in range(_LONGEST_NGRAM):
        ngrams = ngrams[:-1] << np.uint32(8) | data[shift:]
        ngram_hashes.append(
            (ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _CELL_BITS)).astype(
                np.uint16
            )
        )
    for start, end in pairwise(offsets.tolist()):
        indices = np.concatenate(
            [
                hashes[start : max(start, end - shift)]
                for shift, hashes in enumerate(ngram_hashes)
            ]
        )
        yield np.sqrt(
            np.bincount(indices, minlength=1 << _CELL_BITS).astype(np.float32)
            / np.float32(len(indices))
        )


def _sparse_profile_columns(texts: pa.Array) -> dict:
    indices, values = zip(
        *(
            (np.flatnonzero(profile), profile[profile > 0])
            for profile in _profiles(texts)
        )
    )
    lengths = np.array([len(row_indices) for row_indices in indices])
    return {
        "cells": to_list_array(np.concatenate(indices), lengths),
        "values": to_list_array(np.concatenate(values), lengths),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _train_svm(key: tuple, examples: pa.Table) -> pa.Table:
    """Train a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced. The learned weights are then scaled so that margins are log odds (Platt, 1999).
    """
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    rows = [
        (c.values.to_numpy(), v.values.to_numpy())
        for c, v in zip(examples["cells"], examples["values"])
    ]
    labels = examples["sign"].to_numpy()
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    regularization = class_sizes / (_COST * len(rows))
    weights = np.zeros(1 << _CELL_BITS)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        previous_duals = duals.copy()
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = (
                labels[i] * (weights[indices] @ values)
                - 1
                + regularization[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + regularization[i])):
                duals[i] += step
                weights[indices] += step * labels[i] * values
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break

    slopes = np.geomspace(0.1, 50, 100)
    logits = np.outer(
        slopes,
        labels * np.array([weights[indices] @ values for indices, values in rows]),
    )
    losses = (
        np.logaddexp(0, logits) - logits * (class_sizes + 1) / (class_sizes + 2)
    ).sum(axis=1)
    return pa.table(
        {
            "machine": [key[0].as_py()],
            "weights": [(weights * slopes[losses.argmin()]).astype(np.float32)],
        }
    )


def _pairwise_problems(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """List each SVM's positive and negative languages: all family pairs first, then the pairs within each family."""
    within_family = (
        combinations([[language] for language in family], 2) for family in families
    )
    return list(chain(combinations(families, 2), *within_family))


def _select_maximin_classes(
    probs: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the class with the highest minimum pairwise probability, along with that probability."""
    min_probs = np.ones((len(probs), num_classes))
    for prob, (positive, negative) in zip(probs.T, combinations(range(num_classes), 2)):
        min_probs[:, positive] = np.minimum(min_probs[:, positive], prob)
        min_probs[:, negative] = np.minimum(min_probs[:, negative], 1 - prob)
    return min_probs.argmax(axis=1), min_probs.max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its languages grouped by family, and one row of ``weights`` per SVM."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def _decide(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = _sigmoid(
                np.array(
                    [self.weights @ profile for profile in _profiles(texts)], float
                )
            )
            num_classes = np.array([len(self.families), *map(len, self.families)])
            between_probs, *within_probs = np.split(
                probs, np.cumsum(num_classes * (num_classes - 1) // 2), axis=1
            )
            best_family, family_prob = _select_maximin_classes(
                between_probs, len(self.families)
            )
            for family_index, members in enumerate(self.families):
                mask = has_letter & (best_family == family_index)
                best_member, member_prob = _select_maximin_classes(
                    within_probs[family_index][mask], len(members)
                )
                languages[mask], scores[mask] = (
                    np.array(members, object)[best_member],
                    family_prob[mask] * member_prob,
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, text: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed as P(family) * P(language | family)."""

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], max_bytes=1 << 20
            )
            return pa.concat_arrays([self._decide(batch["text"]) for batch in batches])

        return predict_language(sanitized_text(text))


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts per ``lang``, as profiles with a deterministic random ``rank``.

    Duplicates share a hash and are sampled together, so the rate is based on the number of distinct texts that
    contain a letter. Texts are oversampled so that even a small sample is unlikely to fall short.
    """
    sample_key = (F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53)).alias("draw")
    valid = labelled.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", sample_key
    )
    counts = valid.groupBy("lang").agg(F.count_distinct("draw")).take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    sample_size = max_examples + max(max_examples / 4, _MIN_SPARE_TEXTS)
    rates = [
        F.when(F.col("lang") == language, sample_size / count)
        for language, count in counts
    ]
    sampled = valid.filter(F.col("draw") < F.coalesce(*rates, F.lit(0.0)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        sampled.distinct()
        .select("lang", "text", rank.alias("rank"))
        .filter(F.col("rank") <= max_examples)
    )
    return map_text_batches(
        ranked, _sparse_profile_columns, "cells array<int>, values array<float>"
    )


def _mean_profile(key: tuple, examples: pa.Table) -> pa.Table:
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cells", "values")
    )
    total = np.bincount(indices, values, 1 << _CELL_BITS)
    return pa.table(
        {"lang": [key[0].as_py()], "profile": [total / np.linalg.norm(total)]}
    )


def _merge_similar_groups(
    groups: list[list[str]], predefined: np.ndarray, profiles: Mapping[str, np.ndarray]
) -> list[list[str]]:
    """Merge the most similar groups by average-linkage clustering, never merging two ``predefined`` families.

    Within the size limit, related groups always merge, and others only while there are too many groups. For ``n``
    languages, ``0.8 * n ** (2 / 3)`` families, none much larger than ``sqrt(n)``, minimize the total number of SVMs.
    """
    target_count = round(0.8 * len(profiles) ** (2 / 3))
    max_size = math.isqrt(len(profiles)) + 2
    centroids = np.array(
        [
            np.mean([profiles[language] for language in group], axis=0)
            for group in groups
        ]
    )
    similarity = (centroids @ centroids.T).round(9)
    sizes = np.array([len(group) for group in groups])
    while True:
        can_merge = (
            (np.outer(sizes, sizes) > 0)
            & (sizes[:, None] + sizes <= max_size)
            & ~np.outer(predefined, predefined)
        )
        scores = np.where(np.triu(can_merge, 1), similarity, -1)
        dst, src = pair = list(np.unravel_index(scores.argmax(), scores.shape))
        if scores[dst, src] < (
            0 if np.count_nonzero(sizes) > target_count else RELATED
        ):
            return [sorted(group) for group in groups if group]
        similarity[dst] = similarity[:, dst] = np.average(
            similarity[pair], axis=0, weights=sizes[pair]
        )
        groups[dst], groups[src] = groups[dst] + groups[src], []
        sizes[pair], predefined[dst] = (len(groups[dst]), 0), predefined[pair].any()


def _group_languages(
    examples: DataFrame, families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    """Group the languages in ``examples`` according to ``families``, clustering unlisted ones by their profiles."""
    language_to_family = {
        language: (name,)
        for name, languages in families.items()
        for language in languages
    }
    grouped: dict[object, list[str]] = {}
    for language in sorted(
        row.lang for row in examples.select("lang").distinct().collect()
    ):
        grouped.setdefault(language_to_family.get(language, language), []).append(
            language
        )
    groups = list(grouped.values())
    predefined = np.array([group[0] in language_to_family for group in groups])
    if predefined.all():
        return groups
    means = (
        examples.groupBy("lang")
        .applyInArrow(_mean_profile, "lang string, profile array<double>")
        .toArrow()
    )
    return _merge_similar_groups(
        groups,
        predefined,
        dict(zip(means["lang"].to_pylist(), means["profile"].to_numpy())),
    )


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageModel:
    """Train a language classifier on a sample of up to ``max_examples`` full texts per language.

    Only texts that contain a letter and have a non-null ``lang`` are used. Labels may be arbitrary strings. Those not
    listed in ``families`` join a similar family or form new ones. More than ``MAX_LANGUAGES`` raise ``ValueError``.
    """
    spark = docs.sparkSession
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.isnotnull("lang")
    )
    with workspace(spark) as scratch:
        examples = scratch.table(_sample_examples(labelled, max_examples), "examples")
        language_groups = _group_languages(examples, families)
        problems = _pairwise_problems(language_groups)
        assignments = [
            (svm_id, language, label, -(-max_examples // len(class_languages)))
            for svm_id, problem in enumerate(problems)
            for label, class_languages in zip((1, -1), problem)
            for language in class_languages
        ]
        assignments = F.broadcast(
            spark.createDataFrame(
                assignments, "machine long, lang string, sign int, quota long"
            )
        )
        train = (
            examples.join(assignments, "lang")
            .filter("rank <= quota")
            .repartition(max(1, len(problems)), "machine")
        )
        svms = train.groupBy("machine").applyInArrow(
            _train_svm, "machine long, weights array<float>"
        )
        weights = pc.list_flatten(
            svms.toArrow().sort_by("machine")["weights"]
        ).to_numpy()
    return LanguageModel(language_groups, weights.reshape(-1, 1 << _CELL_BITS))


def identify_languages(
    docs: DataFrame,
    held_out: Column | None = None,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> DataFrame:
    """Train on the rows not held out, then return ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for all rows.

    Predictions depend only on the full text. The result is ``und`` with a score of 0 if the text is null or has no
    letters, or if there is no usable training data. Ties go to the language code that sorts first. Rows with a null
    ``lang`` are scored but not used for training. Duplicate rows and rows with a null id are preserved. Empty input
    produces empty output.
    """
    df = docs.select(doc_id(), held_out_flag(held_out), "lang", "text")
    model = fit_languages(df.filter("not held_out"), families, max_examples)
    return df.withColumn("found", model.predict()).select(
        "doc_id", "held_out", "found.*"
    )
