"""Test the Gibbs sampler against exact Chinese restaurant process distributions."""

from collections import Counter

import numpy as np
import pytest

from commonpot.llm.arrays import hash64
from commonpot.llm.seating import PitmanYorParams, sample_gamma

NUM_DRAWS = 40_000
CHAIN_IDS = np.arange(NUM_DRAWS)


@pytest.mark.parametrize("shape", [0.0, 0.15, 1.0, 7.5, 1e9])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(NUM_DRAWS, shape), hash64(CHAIN_IDS))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


def test_gibbs_sweeps_converge_to_exact_posterior():
    discount = 0.6
    strength = 1.5
    observations = [0, 0, 0, 0, 1, 1, 1]
    base_probs = [0.3, 0.05]
    # Enumerate all seating arrangements, adding one customer at a time. Each table is (dish, size).
    seatings = [((), 1.0)]
    for dish in observations:
        new_table_seatings = [
            (
                (*tables, (dish, 1)),
                weight * (strength + discount * len(tables)) * base_probs[dish],
            )
            for tables, weight in seatings
        ]
        seatings = new_table_seatings + [
            (
                (*tables[:n], (dish, size + 1), *tables[n + 1 :]),
                weight * (size - discount),
            )
            for tables, weight in seatings
            for n, (table_dish, size) in enumerate(tables)
            if table_dish == dish
        ]
    posterior = Counter()
    for tables, weight in seatings:
        posterior[
            tuple(
                sum(table_dish == dish for table_dish, _ in tables) for dish in (0, 1)
            )
        ] += weight

    params, tables = PitmanYorParams(discount, strength), np.ones((2, NUM_DRAWS), int)
    for sweep in range(12):
        table_rate = params.draw_appetite(
            tables.sum(axis=0), hash64(CHAIN_IDS, 3 * sweep)
        )
        for dish in (0, 1):
            customers = np.full(NUM_DRAWS, observations.count(dish))
            rng_keys = hash64(CHAIN_IDS, 3 * sweep + dish + 1)
            tables[dish] = params.draw_tables(
                customers, table_rate * base_probs[dish], rng_keys
            )
    histogram = Counter(zip(*tables.tolist()))
    for table_counts, weight in posterior.items():
        assert histogram[table_counts] / NUM_DRAWS == pytest.approx(
            weight / posterior.total(), abs=0.008
        )


@pytest.mark.parametrize("discount", [0.6, 0.85])
@pytest.mark.parametrize("rate", [0.1, 3, 100, 3000])
def test_table_counts_approximate_exact_distribution_for_large_customer_counts(
    discount, rate
):
    num_customers, table_counts = 600, np.arange(601)
    pmf = (table_counts == 1).astype(float)
    for num_seated in range(1, num_customers):
        pmf = pmf * (num_seated - discount * table_counts) + rate * np.roll(pmf, 1)
        pmf /= pmf.sum()
    expected_mean = pmf @ table_counts
    samples = PitmanYorParams(discount, 1).draw_tables(
        np.full(NUM_DRAWS, num_customers), np.full(NUM_DRAWS, rate), hash64(CHAIN_IDS)
    )
    assert samples.mean() == pytest.approx(expected_mean, rel=0.03)
    assert samples.std() == pytest.approx(
        np.sqrt(pmf @ (table_counts - expected_mean) ** 2), rel=0.05
    )


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        PitmanYorParams(discount=1.0, strength=1.0)
