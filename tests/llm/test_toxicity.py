"""Tests for nearest-neighbour toxicity scoring. The insults are made-up nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larderlake.llm import toxicity
from larderlake.llm.block_max import BlockMaxIndex
from tests.builders import make_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)

INSULTS = ["blarg", "fnord", "grömp"]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts of which every fifth is toxic, plus many toxic near-duplicates."""
    rng = random.Random(6)
    texts = [
        " ".join(
            [random_text(doc_id, 30), *rng.sample(INSULTS, 0 if doc_id % 5 else 2)]
        )
        for doc_id in range(300)
    ]
    texts += [f"{random_text('copied', 200)} blarg {i}" for i in range(150)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(len(texts))
    ]
    labels += [(0, 0), (1, None), (None, 1), (999, 1), (998, 0)]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (998, None), (None, "")])
    return toxicity.train_toxicity_model(
        docs, make_df(spark, "doc_id bigint, toxic int", labels)
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    dense = rng.integers(1, 4, (2000, 30)) * (rng.random((2000, 30)) < 0.1)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    dense = dense[np.argsort(dense.argmax(axis=1))]
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 30, block_size=8)
    scored_blocks = []
    score_fn = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda query, blocks: scored_blocks.extend(blocks) or score_fn(query, blocks),
    )
    for terms, weights in vectors[::20]:
        products = (dense[:, term] * weight for term, weight in zip(terms, weights))
        cosines = sum(products, np.zeros(len(dense)))
        expected_ids = [
            i for i in np.argsort(-cosines, kind="stable")[:7] if cosines[i] > 0
        ]
        actual_ids, scores = index.nearest((terms, weights), 7)
        assert actual_ids.tolist() == expected_ids and scores == pytest.approx(
            cosines[expected_ids]
        )
    assert len(scored_blocks) < 100 * index.blocks / 3


def test_vocabulary_contains_only_insults_despite_near_duplicates(model):
    assert sorted(model.space.terms) == INSULTS
    idf = dict(zip(model.space.terms, model.space.idf))
    assert idf["blarg"] < min(idf["fnord"], idf["grömp"])


def test_detects_insults_at_any_position_and_returns_evidence(spark, model):
    toxic = [(1, "You FNORD, you Grömp!")] * 2 + [
        (None, f"{random_text(0, 400_000)} fnord grömp")
    ]
    clean = [(2, None), (3, ""), (None, random_text("copied", 200))]
    docs = with_clashing_columns(documents(spark, toxic + clean))
    rows = toxicity.score_toxicity(docs, model).collect()
    assert (
        len({row.score for row in rows[:3]})
        == len({row.score for row in rows[3:]})
        == 1
    )
    assert 0 < rows[3].score < 0.05 and 0.9 < rows[0].score < 1
    assert sorted(rows[0].toxic_terms) == INSULTS[1:] and rows[3].evidence == []
    assert [neighbour[1:] for neighbour in rows[0].evidence] == [
        (1, pytest.approx(1))
    ] * 3

    filtered_rows = toxicity.drop_toxic(docs, model, threshold=0.3).collect()
    assert [row[:2] for row in filtered_rows] == clean
    assert_passed_through(filtered_rows)


def test_scores_are_zero_without_toxic_examples(spark):
    docs = documents(spark, [(1, "blarg"), (2, None)])
    model = toxicity.train_toxicity_model(
        docs, make_df(spark, "doc_id bigint, toxic int", [(1, 0)])
    )
    assert [row.score for row in toxicity.score_toxicity(docs, model).collect()] == [
        0,
        0,
    ]


def learned_from(spark, examples: list[tuple[str, int]], **options):
    texts, labels = zip(*examples)
    labels_df = make_df(spark, "doc_id bigint, toxic int", list(enumerate(labels)))
    return toxicity.train_toxicity_model(
        documents(spark, enumerate(texts)), labels_df, **options
    )


def test_training_drops_duplicates_but_keeps_texts_sharing_a_passage(spark):
    passage = random_text("passage", 120)
    duplicated_text = random_text("copied", 200)
    insults = [INSULTS[i % 3] if i % 10 == 9 else "" for i in range(180)]
    distinct = [
        (f"{random_text(i, 30)} {insult} {passage}", int(bool(insult)))
        for i, insult in enumerate(insults)
    ]
    distinct += [
        (duplicated_text, 0),
        ("too short", 0),
        ("also short", 0),
        ("too short", 1),
    ]
    duplicates = [
        *distinct[20:40],
        (f"{duplicated_text} and more", 0),
        ("too short", 0),
    ]
    model = learned_from(spark, distinct + duplicates)
    assert sorted(model.ids) == list(range(len(distinct)))
    assert sorted(model.space.terms) == INSULTS
    unseen_docs = documents(
        spark, enumerate(f"{word} {passage}" for word in ["kind", *INSULTS])
    )
    filtered_df = toxicity.drop_toxic(unseen_docs, model, threshold=0.3)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_learns_insults_from_few_labels(spark):
    examples = [(f"{random_text(i, 30)} {INSULTS[i % 3]}", 1) for i in range(12)]
    examples += [(random_text(i, 30), 0) for i in range(12, 64)]
    model = learned_from(spark, examples)
    assert sorted(model.space.terms) == INSULTS
    unseen_docs = documents(spark, enumerate(["kind", *INSULTS]))
    filtered_df = toxicity.drop_toxic(unseen_docs, model, threshold=0.3)
    assert [row.doc_id for row in filtered_df.collect()] == [0]
    assert learned_from(spark, examples, min_evidence=19.5).space.terms == []


def test_warns_and_selects_no_terms_when_no_word_predicts_labels(spark, caplog):
    rng = random.Random(1)
    words = random_text("vocabulary", 400).split()
    examples = [(" ".join(rng.sample(words, 30)), int(i < 12)) for i in range(64)]
    assert learned_from(spark, examples).space.terms == []
    assert "all texts will score alike" in caplog.text
