"""Tests for the quality and language models. The low-quality texts and the languages are synthetic."""

import random
import statistics
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import byte_gru, language, queries
from lakeload.llm.language import LanguageModel, pooled_probabilities
from lakeload.llm.learning import SampleLimits, random_weights, draw_training_sample
from lakeload.llm.quality_model import AttentionPass, QualityModel, passage_features
from lakeload.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    kept_clashes,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset


def reference_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def assert_gradients(weights, loss_fn, grad_fn):
    """Check each gradient against a central finite difference of the loss along a random direction."""
    weights = {name: values.astype(float) for name, values in weights.items()}
    for name, grad in grad_fn(weights).items():
        step = np.random.default_rng(0).normal(0, 1e-6, grad.shape)
        loss_delta = loss_fn(weights | {name: weights[name] + step}) - loss_fn(
            weights | {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((grad * step).sum(), rel=1e-4), name


def test_training_sample_is_bounded_balanced_and_independent_of_row_order(spark):
    rows = [
        *((i, f"{i:>100}") for i in range(1000)),
        (None, "no id"),
        (1000, "x" * 5000),
        *[(3, "copy")] * 500,
    ]
    docs = make_corpus_df(spark, rows)
    labels = docs.select(
        "doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id") > 990).alias("label")
    )
    texts, sampled_labels, label_counts = sample = draw_training_sample(
        docs, labels, SampleLimits(50, 64_000)
    )
    assert label_counts == {True: 10, False: 987}
    assert (
        Counter(sampled_labels) == {True: 9, False: 40}
        and [int(text) > 990 for text in texts] == sampled_labels
    )
    assert (
        draw_training_sample(
            docs.repartition(3), labels.repartition(5), SampleLimits(50, 64_000)
        )
        == sample
    )
    assert draw_training_sample(docs, labels, SampleLimits(50, 2000)) == (
        texts[:20],
        sampled_labels[:20],
        label_counts,
    )
    assert (
        len(
            draw_training_sample(
                docs, docs.selectExpr("3L AS doc_id", "1 AS label"), SampleLimits(50)
            )[0]
        )
        == 50
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights(
        rng,
        encoder=(6, 5),
        content=(3, 6),
        gate=(3, 6),
        relevance=(3,),
        score=(6,),
        bias=(1,),
    )
    bags = [rng.normal(size=(count, 5)) for count in (1, 4, 7)]
    targets = np.array([1, 0, 1])

    def loss(params):
        return np.logaddexp(
            0, AttentionPass(params, bags).logits * (1 - 2 * targets)
        ).mean()

    assert_gradients(
        weights, loss, lambda params: AttentionPass(params, bags).gradients(targets)
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    symbols = rng.integers(250, byte_gru.PADDING + 1, (9, 5))
    labels = rng.integers(3, size=5)

    def loss(params):
        target_probs = byte_gru.predict_position_probabilities(params, symbols)[
            :, labels, np.arange(5)
        ]
        return -np.log(target_probs[symbols != byte_gru.PADDING]).mean()

    weights = byte_gru.init_gru_weights(rng, 4, 3)
    assert_gradients(
        weights, loss, lambda params: byte_gru.gradients(params, symbols, labels)
    )


def test_predicts_quality_for_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample, "labels")
    }
    predictions = queries.quality_scores(spark, sample).collect()
    assert len(predictions) == len(read_parquet_rows(sample, "documents"))
    for row in predictions:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == (reference_fold(row.doc_id, 4) == 2)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert statistics.fmean(row.predicted == label for row in held_out_rows) > 0.9


def test_predicts_language_for_held_out_documents(spark, sample):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample, "documents")
    }
    predictions = queries.languages(spark, sample).collect()
    assert len(predictions) == len(true_langs)
    assert all(
        0 <= row.score <= 1 and row.held_out == (reference_fold(row.doc_id, 5) == 0)
        for row in predictions
    )
    assert (
        statistics.fmean(
            row.lang_pred == true_langs[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.97
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.languages])
def test_held_out_labels_do_not_leak_into_training(spark, tables_root, tmp_path, query):
    source_dir = f"{tables_root}/sf0.001"
    fold_hash = "crc32(string(doc_id))"
    overrides = {
        "labels": {"quality": F.expr(f"if({fold_hash} % 4 = 2, 1 - quality, quality)")},
        "documents": {
            "lang": F.expr(f"if({fold_hash} % 5 = 0, 'xx', lang)"),
            "source": F.lit("other"),
        },
    }
    for name, columns in overrides.items():
        spark.read.parquet(f"{source_dir}/{name}.parquet").withColumns(
            columns
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, source_dir)
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(seed, corrupt_index=None, n_passages=6):
        parts = [generate_text(100 * seed + i, 64) for i in range(n_passages)]
        return "\n".join(
            part.replace(" ", "$$$ ") if i == corrupt_index else part
            for i, part in enumerate(parts)
        )

    docs = make_corpus_df(
        spark, [make_text(i, i // 2 % 6 if i % 2 else None) for i in range(120)]
    )
    model = QualityModel.fit(
        docs, docs.selectExpr("doc_id", "1 - doc_id % 2 AS quality")
    )
    assert (
        AttentionPass(
            model.weights, [passage_features(make_text(500, 4).encode())]
        ).attention.argmax()
        == 4
    )
    clean, corrupted = model.score(
        make_corpus_df(spark, [make_text(501, None, 12), make_text(501, 11, 12)])
    ).collect()
    assert clean.score > 0.9 and corrupted.score < 0.3
    [explanation] = model.explain(
        make_corpus_df(spark, [make_text(501, 11, 12)])
    ).collect()
    top_passage = max(explanation.passages, key=lambda passage: passage.attention)
    assert top_passage[:2] == (11 * 64, 12 * 64) and top_passage.score < 0.3


def test_passages_cover_all_words_and_reconstruct_document_score(spark):
    docs = with_conflicting_columns(
        make_corpus_df(
            spark, [*EDGE_CASE_TEXTS, generate_text(0, 65), generate_text(1, 5000)]
        ),
        "passages",
    )
    model = QualityModel.fit(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"), steps=5
    )
    for row in model.explain(model.score(docs)).collect():
        starts, ends, attention, scores = map(np.array, zip(*row.passages))
        assert [0, *ends] == [
            *starts,
            len(split_on_whitespace(row.text)),
        ] and kept_clashes(row)
        assert attention @ np.log(scores / (1 - scores)) == pytest.approx(
            np.log(row.score / (1 - row.score)), abs=1e-4
        )
    assert model.explain(docs.limit(0)).collect() == []


def test_quality_model_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0)),
        (20, generate_text(0)),
        (20, generate_text(0)),
        (21, generate_text(1, 100_000)),
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, rows), "score", "data")
    label_rows = [
        (0, 0),
        (1, 0),
        (4, None),
        (None, 1),
        (20, 1),
        (20, 1),
        (5, 0),
        (5, 1),
        (21, 1),
        (99, 0),
    ]
    labels = with_conflicting_columns(
        create_small_df(spark, label_rows, "doc_id bigint, quality int")
    )
    predictions = QualityModel.fit(docs, labels, steps=20).score(docs).collect()
    assert len(predictions) == len(rows) and all(
        kept_clashes(row) and 0 <= row.score <= 1 for row in predictions
    )
    assert (
        predictions[0].score
        == predictions[1].score
        < 0.5
        < predictions[-2].score
        == predictions[-4].score
    )
    assert {
        row.score
        for row in QualityModel.fit(docs, labels.limit(0)).score(docs).collect()
    } == {0.5}
    assert QualityModel.fit(docs.limit(0), labels).score(docs.limit(0)).collect() == []


def generate_anagram_text(seed, lang, n_words=40):
    """Generate text in one of two languages that share letter frequencies and differ only in letter order."""
    text = " ".join(
        random.Random(seed).choices(["abc", "abd", "bcd", "acd"], k=n_words)
    )
    return text if lang == "up" else text[::-1]


@pytest.fixture(scope="module")
def anagram_model(spark):
    rows = [
        (i, generate_anagram_text(i, lang), lang)
        for i, lang in enumerate(["up", "down"] * 20)
    ]
    rows += [
        (None, "abc", "no id"),
        (50, None, "no text"),
        (51, "123", "no letter"),
        (52, "abc", None),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    return LanguageModel.fit(docs, steps=80)


def test_language_model_learns_byte_order_and_scores_full_text(spark, anagram_model):
    mostly_down = f"{generate_anagram_text(0, 'up', 20_000)} {generate_anagram_text(0, 'down', 60_000)}"
    texts = [
        generate_anagram_text(99, "up"),
        generate_anagram_text(99, "down"),
        mostly_down,
    ]
    predictions = anagram_model.identify(make_corpus_df(spark, texts)).collect()
    assert anagram_model.languages == ["down", "up"]
    assert [row.lang_pred for row in predictions] == ["up", "down", "down"]
    assert [row.score for row in predictions] == pytest.approx([1, 1, 0.75], abs=0.05)


def test_spans_mark_language_boundaries(spark, anagram_model):
    up = generate_anagram_text(0, "up", 20_000).replace("d a", "d \U0001f600 a", 40)
    down = generate_anagram_text(1, "down", 100)
    with_foreign_word = (
        f"{generate_anagram_text(2, 'up')} dba {generate_anagram_text(3, 'up')}"
    )
    mixed, monolingual = anagram_model.spans(
        make_corpus_df(spark, [f"{up} {down} {up[-400:]}", with_foreign_word])
    ).collect()
    assert [span.lang for span in mixed.lang_spans] == ["up", "down", "up"]
    assert mixed.lang_spans[1][1:3] == pytest.approx(
        (len(up), len(up) + len(down)), abs=8
    )
    assert [span[:3] for span in monolingual.lang_spans] == [
        ("up", 0, len(with_foreign_word))
    ]


def test_spans_cover_edge_case_texts(spark, anagram_model):
    docs = with_conflicting_columns(
        make_corpus_df(spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "中"] * 2]),
        "lang_spans",
    )
    for row in anagram_model.spans(anagram_model.identify(docs)).collect():
        length = 0 if row.lang_pred == "und" else len(row.text)
        assert [0, *(span.end for span in row.lang_spans)] == [
            *(span.start for span in row.lang_spans),
            length,
        ]
        assert kept_clashes(row) and all(
            0 <= span.score <= 1 for span in row.lang_spans
        )
    assert not any(
        row.lang_spans
        for row in anagram_model._replace(languages=[]).spans(docs).collect()
    )


def test_probabilities_are_independent_of_batching(anagram_model, monkeypatch):
    texts = [
        generate_anagram_text(n_words, "up", n_words).encode()
        for n_words in (1, 0, 16, 17, 500)
    ]
    unbatched = np.vstack(
        [pooled_probabilities(anagram_model.weights, [data]) for data in texts]
    )
    monkeypatch.setattr(language, "_SEGMENTS_PER_BLOCK", 3)
    np.testing.assert_allclose(
        pooled_probabilities(anagram_model.weights, texts), unbatched, atol=1e-5
    )


def test_save_and_load_preserves_predictions(spark, anagram_model, tmp_path):
    docs = make_corpus_df(spark, [generate_text(0), "abc abd"])
    quality_model = QualityModel.fit(
        docs, docs.selectExpr("doc_id", "doc_id AS quality"), steps=5
    )
    quality_model.save(spark, f"{tmp_path}/quality.json")
    anagram_model.save(spark, f"{tmp_path}/language.json")
    assert to_multiset(
        QualityModel.load(spark, f"{tmp_path}/quality.json").score(docs)
    ) == to_multiset(quality_model.score(docs))
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/language.json")
    assert to_multiset(loaded_model.identify(docs)) == to_multiset(
        anagram_model.identify(docs)
    )


def test_language_model_handles_edge_case_rows(spark, anagram_model):
    docs = with_conflicting_columns(
        make_corpus_df(spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "中"] * 2]),
        "score",
        "lang_pred",
    )
    predictions = anagram_model.identify(docs).collect()
    assert len(predictions) == docs.count() and all(map(kept_clashes, predictions))
    for row in predictions:
        assert ((row.lang_pred, row.score) == ("und", 0)) != any(
            map(str.isalpha, row.text or "")
        )
    untrained_model = LanguageModel.fit(docs.limit(0).withColumn("lang", F.lit("xx")))
    assert {
        (row.lang_pred, row.score) for row in untrained_model.identify(docs).collect()
    } == {("und", 0)}
    assert anagram_model.identify(docs.limit(0)).collect() == []
