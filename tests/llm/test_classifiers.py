"""Test the language, quality and toxicity classifiers on held-out documents. The toxic terms are synthetic."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import sorted_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    make_labels,
    generate_text,
    fold_of,
    split,
    with_edge_case_rows,
)
from wattyard.llm import language, quality, queries, term_weights, toxicity
from wattyard.llm.block_max import BlockMaxIndex
from wattyard.llm.frames import in_fold, workspace

INSULTS = [
    stem + suffix
    for stem in ("zorb", "quax", "vimp")
    for suffix in ("", "el", "oid", "ix")
]
NOISE_TRANSFORMS = [
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:2] * 30),
]


def test_language_id_on_held_out_documents_and_edge_cases(spark):
    true_langs = [list(SYLLABLES)[doc_id % len(SYLLABLES)] for doc_id in range(360)]
    # Mislabel the held-out rows to detect leakage: a model trained on them would learn the wrong language.
    rows = [
        {
            "text": generate_text(n, 25, lang),
            "lang": "xx" if fold_of(n, 3) == 1 else lang,
        }
        for n, lang in enumerate(true_langs)
    ]
    docs = documents(spark, with_edge_case_rows(rows))
    result = language.identify_languages(docs, in_fold(3, 1), max_examples=30)
    rows_by_id = collect_by_id(result)
    held_out = [doc_id for doc_id in range(360) if rows_by_id[doc_id]["held_out"]]
    assert held_out == [doc_id for doc_id in range(360) if fold_of(doc_id, 3) == 1]
    assert (
        np.mean(
            [
                rows_by_id[doc_id]["lang_pred"] == true_langs[doc_id]
                for doc_id in held_out
            ]
        )
        >= 0.98
    )
    edge_cases = [rows_by_id[360 + offset] for offset in range(len(EDGE_CASE_TEXTS))]
    assert [row["lang_pred"] == "und" for row in edge_cases] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang_pred"] == "und")
        for row in rows_by_id.values()
    )
    assert (
        rows_by_id[None]["lang_pred"] == rows_by_id[-1]["lang_pred"] == "en"
        and result.count() == docs.count()
    )


def test_svms_are_trained_between_and_within_language_families(spark):
    model = language.fit_languages(
        documents(
            spark,
            [{"text": generate_text(0, 25, lang), "lang": lang} for lang in SYLLABLES],
        )
    )
    assert model.families == [["de", "en", "nl"], ["el"], ["es", "fr"]]
    assert len(model.weights) == 3 + 3 + 0 + 1


def test_clusters_100_languages_with_unknown_codes_into_families(spark):
    # Synthetic data: 20 families of five languages, which share 12 of their 15 syllables.
    def generate_syllables(count):
        return [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(count)
        ]

    rng = random.Random(6)
    family_syllables = [generate_syllables(12) for _ in range(20)]
    syllables_by_lang = {
        f"x{n:02}-Latn": family_syllables[n % 20] + generate_syllables(3)
        for n in range(100)
    }
    rows = [
        {
            "lang": lang,
            "text": " ".join("".join(rng.choices(syllables, k=2)) for _ in range(60)),
        }
        for _ in range(8)
        for lang, syllables in syllables_by_lang.items()
    ]
    model = language.fit_languages(documents(spark, rows[:600]))
    family_by_lang = {
        lang: family_id
        for family_id, family in enumerate(model.families)
        for lang in family
    }
    assert all(
        len({family_by_lang[lang] for lang in list(syllables_by_lang)[family::20]}) == 1
        for family in range(20)
    )
    assert len(model.families) >= 15 and len(model.weights) < 500
    eval_df = documents(spark, rows[600:]).select(
        (model.predict()["lang_pred"] == F.col("lang")).alias("right")
    )
    assert np.mean(values(eval_df, "right", by=None)) >= 0.98


def test_svm_weights_match_gradient_descent_reference():
    texts = pa.array(
        [generate_text(n, 12, "de" if n < 20 else "nl") for n in range(30)]
    )
    signs = np.where(np.arange(30) < 20, 1, -1)
    profiles = np.array(list(language._profiles(texts)), float)
    examples = pa.table(
        {"lang": ["x"] * 30, "rank": range(30), "sign": signs}
        | language._sparse_profile_columns(texts)
    )
    actual = np.array(
        language._train_svm((pa.scalar(0),), examples)["weights"][0].as_py()
    )
    costs = language._COST * 30 / np.where(signs > 0, 20, 10)
    kernel = profiles @ profiles.T
    dual_coefs = np.zeros(30)
    for _ in range(20_000):
        dual_coefs -= 0.002 * (
            dual_coefs
            - costs * signs * np.maximum(0, 1 - signs * (kernel @ dual_coefs))
        )
    expected = dual_coefs @ profiles
    assert actual @ expected / np.linalg.norm(actual) / np.linalg.norm(expected) > 0.999


def test_probability_ties_are_broken_by_language_code(spark):
    zero_weight_model = language.LanguageModel(
        [["aa", "ab"], ["ba"]], np.zeros((2, 1 << language._CELL_BITS), np.float32)
    )
    assert documents(spark, ["some words"]).select(zero_weight_model.predict()).first()[
        0
    ] == ("aa", 0.25)


@pytest.mark.parametrize(
    "filler",
    [[generate_text(0, 25, "el")] * 5000, list(map(str, range(5000)))],
    ids=["copies", "digits"],
)
def test_duplicates_and_texts_without_letters_do_not_reduce_language_sample_size(
    spark, filler
):
    rows = [
        {"text": text, "lang": "el"}
        for text in [generate_text(n, 25, "el") for n in range(20)] + filler
    ]
    rows += [{"text": generate_text(n, 25), "lang": "en"} for n in range(500)]
    sample_df = language._sample_examples(
        documents(spark, rows).select("lang", "text"), max_examples=30
    )
    assert dict(sample_df.groupBy("lang").count().collect()) == {"el": 20, "en": 30}


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("fr", ("fr", 1))])
def test_language_id_with_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, [{"text": "some words", "lang": lang}])
    assert values(language.identify_languages(docs), "lang_pred score", by=None) == [
        expected
    ]


def test_quality_scores_on_held_out_documents_and_edge_cases(spark):
    texts = [
        (
            generate_text(n, 30 + n % 90)
            if n % 4
            else NOISE_TRANSFORMS[n % 3](split(generate_text(n, 30 + n % 90)))
        )
        for n in range(400)
    ]
    # Flip the held-out labels to detect leakage: training on them would degrade the model.
    labels = [(n, int(bool(n % 4) != (fold_of(n, 2) == 0))) for n in range(400)] + [
        (400, None),
        (None, 1),
        (9999, 1),
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    result = sorted_records(
        quality.score_quality(
            docs, make_labels(spark, "quality", labels), in_fold(2, 0)
        ),
        by="doc_id",
    )
    rows_by_id = {row["doc_id"]: row for row in result}
    assert (
        np.mean(
            [
                rows_by_id[n]["predicted"] == bool(n % 4)
                for n in range(400)
                if rows_by_id[n]["held_out"]
            ]
        )
        >= 0.98
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result
    )
    assert (
        rows_by_id[400]["score"] == rows_by_id[401]["score"]
        and result[0] == result[1]
        and len(result) == docs.count()
    )


def test_summed_normal_equations_match_full_ridge_regression(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 20)
    docs = documents(
        spark,
        [
            (
                generate_text(n, 10 + n)
                if n % 3
                else NOISE_TRANSFORMS[n % 2](split(generate_text(n)))
            )
            for n in range(90)
        ],
    )
    stats_df = quality.document_statistics(
        docs.selectExpr("doc_id", "doc_id >= 80 as held_out", "text")
    )
    model = quality.fit_quality(
        stats_df,
        make_labels(spark, "quality", [(n, int(n % 3 > 0)) for n in range(90)]),
        40,
    )
    features = model.features(
        stats_df.toArrow().sort_by("doc_id")["statistics"].combine_chunks()
    )[:80]
    augmented_features = np.vstack([features, math.sqrt(quality.RIDGE) * np.eye(41)])
    targets = np.append((np.arange(80) % 3 > 0) - 0.5, np.zeros(41))
    assert model.weights == pytest.approx(
        np.linalg.lstsq(augmented_features, targets)[0], abs=1e-6
    )


def test_fourier_features_approximate_a_gaussian_kernel(spark):
    stats_df = quality.document_statistics(
        documents(spark, [generate_text(n, 5 + 9 * n) for n in range(12)]).select(
            "text"
        )
    )
    statistics = stats_df.toArrow()["statistics"].combine_chunks()
    features = quality._sample_fourier_features(stats_df, 20_000, seed=1)(statistics)[
        :, :-1
    ]
    points = np.array(statistics.to_pylist())
    points /= np.maximum(points.std(axis=0), 0.02) * np.sqrt(points.shape[1])
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.04
    )


def test_toxicity_predictions_and_evidence_on_held_out_documents(spark):
    rng = random.Random(2)
    texts = [
        generate_text(n, 80)
        + ("" if n % 8 else ", ".join(["", *rng.sample(INSULTS, 3)]))
        for n in range(600)
    ]
    texts += [f"{generate_text('far', 30_000)} «ZORBISH» Quaxing!"]
    # Flip the held-out labels to detect leakage: training on them would degrade the model.
    labels = [(n, int((n % 8 == 0) != (fold_of(n, 3) == 0))) for n in range(600)] + [
        (601, None),
        (None, 1),
        (-1, 0),
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    result = sorted_records(
        toxicity.score_toxicity(
            docs, make_labels(spark, "toxic", labels), in_fold(3, 0)
        )
    )
    assert len(result) == docs.count()
    assert {row["doc_id"] for row in result if row["predicted"]} == set(
        range(0, 601, 8)
    )
    for row in result:
        assert 0 <= row["score"] <= 1 and (
            row["evidence"] and row["terms"] or not row["predicted"]
        )
        assert all(
            fold_of(neighbour["doc_id"], 3) != 0 and 0 < neighbour["similarity"] <= 1
            for neighbour in row["evidence"]
        )


def test_term_shared_with_long_clean_texts_is_toxic_only_at_high_density(spark):
    high_density_ids = range(0, 400, 10)
    low_density_ids = range(5, 400, 10)
    texts = [
        generate_text(n, 1500 if n in low_density_ids else 40)
        + " zorb" * (3 if n in high_density_ids else n in low_density_ids)
        for n in range(400)
    ]
    labels_df = make_labels(
        spark, "toxic", [(n, int(n in high_density_ids)) for n in range(400)]
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, texts), labels_df, in_fold(3, 0)
    )
    assert values(scored_df.filter("predicted = 1"), "doc_id", by="doc_id") == list(
        high_density_ids
    )


def test_detects_toxic_passage_at_any_position_in_long_clean_text(spark):
    # Synthetic data: "zorn" is a benign word that appears in long texts and shares a stem with some toxic terms.
    rng = random.Random(3)
    toxic_texts = [
        " ".join([generate_text(n, 40), *rng.sample(INSULTS, 3)]) for n in range(60)
    ]
    clean_texts = [
        generate_text(n, 2000) + " zorn" if n < 100 else generate_text(n, 40)
        for n in range(60, 400)
    ]
    words = split(generate_text("around", 3000))
    passage = "zorbel quaxoid vimp"
    injected_texts = [
        " ".join([*words[:offset], passage, *words[offset:]])
        for offset in (0, 1499, 3000)
    ]
    docs = documents(
        spark,
        [
            *toxic_texts,
            *clean_texts,
            *injected_texts,
            " ".join(words),
            " ".join([*words, "zorn"]),
        ],
    )
    scored_df = toxicity.score_toxicity(
        docs, make_labels(spark, "toxic", [(n, int(n < 60)) for n in range(400)])
    )
    result = sorted_records(scored_df.filter("doc_id >= 400"), by="doc_id")
    assert [row["predicted"] for row in result] == [1, 1, 1, 0, 0]
    assert all(
        [neighbour["toxic"] for neighbour in row["evidence"]]
        == [1] * toxicity.NUM_NEIGHBOURS
        for row in result[:3]
    )
    start_similarities, end_similarities = (
        [neighbour["similarity"] for neighbour in result[n]["evidence"]] for n in (0, 2)
    )
    assert start_similarities == pytest.approx(end_similarities, abs=0.02)
    assert result[0]["score"] == pytest.approx(result[2]["score"], abs=0.02)


def test_sliding_windows_cover_texts_longer_than_window_size():
    sizes = [0, 1, 100, 101, 150, 151, 0, 777]
    expected = [
        (n, start)
        for n, size in enumerate(sizes)
        if size > 100
        for start in [*range(0, size - 100, 50), size - 100]
    ]
    assert list(zip(*toxicity._window_starts(np.array(sizes)))) == expected


def test_toxicity_evidence_matches_brute_force_cosine_similarity(spark):
    def count_terms(words):
        stems = (
            f"{word[:size]}*"
            for word in words
            for size in term_weights.STEM_LENGTHS
            if len(word) >= size
        )
        return Counter([*words, *(stem for stem in stems if stem in toxic_terms)])

    def compute_tfidf(words):
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(
                    301 / (1 + (doc_frequency[term] if term in indexed_terms else 1))
                )
            )
            for term, count in count_terms(words).items()
        }
        weights = {
            term: weight * (term_weights.EMPHASIS if term in toxic_terms else 1)
            for term, weight in weights.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_neighbours(words):
        query = compute_tfidf(words)
        similarities = [
            round(
                sum(
                    query[term] * example[term]
                    for term in query.keys() & example.keys()
                ),
                9,
            )
            for example in example_vectors
        ]
        return [
            (n, similarities[n])
            for n in sorted(range(240), key=lambda n: -similarities[n])[:15]
            if similarities[n]
        ]

    def score_neighbours(neighbours):
        votes = {n: similarity**2 for n, similarity in neighbours}
        return sum(vote for n, vote in votes.items() if n % 6 == 0) / (
            sum(votes.values()) + toxicity.DOUBT
        )

    rng = random.Random(5)
    texts = [
        " ".join(
            [generate_text(n, 30 + n % 7 * 30), *rng.sample(INSULTS, 3 * (n % 6 == 0))]
        )
        for n in range(300)
    ]
    labels_df = make_labels(spark, "toxic", [(n, int(n % 6 == 0)) for n in range(240)])
    result = sorted_records(
        toxicity.score_toxicity(documents(spark, texts), labels_df), by="doc_id"
    )
    toxic_terms = {term for row in result for term in row["terms"]}
    tokenized_docs = [re.findall("[a-z]+", text) for text in texts]
    doc_frequency = Counter(
        term for doc_words in tokenized_docs for term in count_terms(doc_words)
    )
    indexed_terms = {
        term for doc_words in tokenized_docs[:240] for term in count_terms(doc_words)
    }
    example_vectors = [compute_tfidf(doc_words) for doc_words in tokenized_docs[:240]]
    assert set(INSULTS) <= toxic_terms
    for row, doc_words in zip(result, tokenized_docs):
        windows = [
            doc_words[start : start + 100]
            for start in [*range(0, len(doc_words) - 100, 50), len(doc_words) - 100]
            if len(doc_words) > 100
        ]
        passages = [
            doc_words,
            *(window for window in windows if toxic_terms & count_terms(window).keys()),
        ]
        ids, similarities = zip(
            *max(map(find_neighbours, passages), key=score_neighbours)
        )
        assert tuple(neighbour["doc_id"] for neighbour in row["evidence"]) == ids
        assert [
            neighbour["similarity"] for neighbour in row["evidence"]
        ] == pytest.approx(similarities)
        if row["doc_id"] < 240 and len(passages) == 1:
            assert (ids[0], row["evidence"][0]["similarity"]) == (row["doc_id"], 1)


def test_minority_class_is_fully_indexed_and_majority_sample_is_reweighted(spark):
    docs = documents(spark, [generate_text(n, 20) for n in range(104)]).select(
        "doc_id", "text"
    )
    labels_df = make_labels(spark, "toxic", [(n, n // 100) for n in range(104)])
    with workspace(spark) as scratch:
        examples_df = toxicity._draw_examples(scratch, docs, labels_df, max_examples=14)
        assert Counter(values(examples_df, "label weight", by=None)) == {
            (1, 1): 4,
            (0, 10): 10,
            (0, 0): 90,
        }


def test_toxicity_sampling_removes_only_true_duplicates(spark):
    footer = generate_text("footer", 100)
    duplicate = generate_text("copied", 200)
    texts = [f"{generate_text(n, 40)} {footer}" for n in range(20)] + [
        duplicate,
        duplicate,
        f"{duplicate} again",
        duplicate,
    ]
    docs = documents(spark, texts).selectExpr("doc_id", "false as held_out", "text")
    labels_df = make_labels(spark, "toxic", [(n, int(n < 23)) for n in range(24)])
    with workspace(spark) as scratch:
        examples_df = toxicity._draw_examples(
            scratch, docs, labels_df, toxicity.MAX_EXAMPLES
        )
        assert values(examples_df, "doc_id", by="doc_id") == [*range(21), 23]


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_search_matches_full_scan(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 3, (3000, 40)) * (
        rng.random((3000, 40)) < 0.3 / np.arange(1, 41) ** 0.5
    )
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], vocabulary=40)
    queries = matrix[:300]
    offsets = np.append(0, np.count_nonzero(queries, axis=1).cumsum())
    counts, *results = index.nearest(
        offsets, queries.nonzero()[1], queries[queries > 0], k
    )
    for query, rows, top_scores in zip(
        queries,
        *(np.split(array, counts.cumsum()[:-1]) for array in results),
        strict=True,
    ):
        dot_products = (matrix @ query).round(9)
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row] > 0
        ]
        assert rows.tolist() == expected and top_scores == pytest.approx(
            dot_products[expected]
        )


@pytest.mark.parametrize("texts", [[], ["some words", None]])
@pytest.mark.parametrize(
    ("score", "column", "default"),
    [(quality.score_quality, "quality", 0.5), (toxicity.score_toxicity, "toxic", 0)],
)
def test_scoring_handles_empty_labels_and_empty_input(
    spark, texts, score, column, default
):
    assert values(
        score(documents(spark, texts), make_labels(spark, column, [])), "score", by=None
    ) == [default] * len(texts)


def test_language_id_on_empty_input_returns_no_rows(spark):
    assert language.identify_languages(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "right", "least"),
    [
        (queries.languages, "documents", "lang_pred = lang", 0.98),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_dir, query, table, right, least
):
    eval_df = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(queries.read_table(spark, sample_dir, table), "doc_id")
    )
    assert eval_df.agg(F.expr(f"avg(int({right}))")).first()[0] >= least


def test_toxicity_recall_and_false_positives_on_larger_sample_corpus(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    eval_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(values(eval_df.filter("held_out"), "toxic predicted", by=None))
    assert (
        confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )
