import numpy as np
import pytest

from gridtally.llm import gru, queries
from gridtally.llm.arrays import sizes_to_offsets
from gridtally.llm.language_model import score_documents, train_language_model
from gridtally.sources.tables import Tables
from tests.llm.brute_force import compute_unigram_scores
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.support import table_folder

WIDTH = 4


@pytest.fixture
def network() -> gru.Network:
    """A GRU with random double-precision weights."""
    rng = np.random.default_rng(0)
    shapes = (
        array.shape for array in gru.init_network(np.ones(gru.VOCAB_SIZE), WIDTH, 0)
    )
    return gru.Network(*(rng.normal(0, 0.7, shape) for shape in shapes))


def reference_log_probability(network: gru.Network, inputs, targets, state) -> float:
    """Compute the log probability of one sequence directly from the GRU equations."""
    log_prob = 0.0
    for token, target in zip(inputs, targets, strict=True):
        state = state * (token != gru.EOS_ID)
        input_projection = (
            network.from_input @ network.embedding[token] + network.gate_bias[:, 0]
        )
        input_terms, hidden_terms = np.split(input_projection, 3), np.split(
            network.from_state @ state, 3
        )
        update, reset = (
            1 / (1 + np.exp(-input_terms[gate] - hidden_terms[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_terms[2] + reset * hidden_terms[2]
        )
        class_id, member_id = divmod(target, gru.NUM_CLASSES)
        for weights, target_index in (
            (network.to_class, class_id),
            (network.to_member[class_id], member_id),
        ):
            logits = np.append(state, 1) @ weights
            log_prob += logits[target_index] - np.log(np.exp(logits).sum())
    return log_prob


def test_windowed_batch_scores_match_per_sequence_scores(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, gru.VOCAB_SIZE, size), gru.EOS_ID]
        for size in (3, 0, 9000, 700, 3, 1500)
    ]
    scores = gru.log_likelihoods(
        network, np.concatenate(sequences), sizes_to_offsets([*map(len, sequences)])
    )
    expected = [
        reference_log_probability(network, np.roll(ids, 1), ids, np.zeros(WIDTH))
        for ids in sequences
    ]
    assert scores == pytest.approx(expected, rel=1e-10)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 4, (6, 3))
    targets = rng.integers(0, 200, (6, 3))
    state = rng.normal(size=(WIDTH, 3))

    def compute_loss(weights: gru.Network) -> float:
        return (
            -sum(
                reference_log_probability(weights, *example)
                for example in zip(inputs.T, targets.T, state.T)
            )
            / 18
        )

    gradient, _ = gru.gradients(network, inputs, targets, state)
    for name, param in network._asdict().items():
        perturbation = rng.normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: param + delta}))
            for delta in (perturbation, -perturbation)
        )
        assert (getattr(gradient, name) * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_model_learns_long_range_dependencies(spark):
    train_texts = ["open then then shut", "rise then then fall"]
    model = train_language_model(
        make_documents(spark, train_texts * 60_000).repartition(2, "doc_id")
    )
    test_df = make_documents(
        spark, [*train_texts, "open then then fall", "rise then then shut"]
    )
    scored_rows = score_documents(test_df, model).orderBy("doc_id").collect()
    assert len({round(row.base_score, 9) for row in scored_rows}) == 1
    probabilities = [10**row.score for row in scored_rows]
    assert min(probabilities[:2]) > 0.4 > 0.02 > max(probabilities[2:])
    assert sum(probabilities) <= 1


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(odd):
    model = train_language_model(odd.filter("source = 'one'"))
    train_texts = [row[1] for row in EDGE_CASE_ROWS if row[3] == "one"]
    expected = sorted(
        compute_unigram_scores(train_texts, [row[1] for row in EDGE_CASE_ROWS])
    )
    results = [
        np.array(
            sorted(
                row[1:]
                for row in score_documents(odd, model, broadcast_limit).collect()
            )
        )
        for broadcast_limit in (0, 50, 10**6)
    ]
    assert model.tokens == expected[0][2]
    for result in results:
        assert result[:, :3] == pytest.approx(
            np.array(expected)[:, [0, 1, 3]], rel=1e-11
        )
        assert (
            result[:, 3] == pytest.approx(results[0][:, 3]) and (result[:, 3] < 0).all()
        )


def test_handles_empty_input(odd, empty):
    model = train_language_model(empty)
    assert score_documents(empty, model).collect() == []
    for row in score_documents(odd, model).collect():
        assert (row.n_known, row.base_score) == (0, pytest.approx(0, abs=1e-9))
        assert -np.inf < row.score < 0


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_rows(spark):
    folder = table_folder("sf0.01")
    scores_df = queries.language_model_scores(spark, folder)
    rows = scores_df.join(Tables(spark, folder)["documents"], "doc_id").collect()
    expected = compute_unigram_scores(
        [row.text for row in rows if not row.held_out], [row.text for row in rows]
    )
    assert np.array([row[2:6] for row in rows]) == pytest.approx(
        np.array(expected), rel=1e-11
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert len(gains) > 150 and np.median(gains) > 0.2
