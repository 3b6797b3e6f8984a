"""Bin packing from a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how many times
to use each configuration to cover all pieces with the fewest sequences. Its size depends only on
the capacity, so planning time is independent of the number of pieces.
"""

from collections import Counter
from itertools import product

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# (step, sharpness) pairs. Low sharpness favours full sequences, which suits corpora with many
# short pieces; high sharpness reserves scarce lengths for the configurations that need them.
_SCHEDULES = ((0.5, 0.02), (0.25, 0.2), (0.1, 1.0))
_ROUNDING_THRESHOLDS = (0.5, 1.0, 0.0)
_WASTE_ALLOWANCES = (0.0, 0.002, 1.0)


def _to_configuration(pieces: Counter) -> Configuration:
    return tuple(sorted(pieces.items(), reverse=True))


def _used_capacity(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve unbounded knapsack, returning the best value and first length to pack per capacity.

    ``prices[length]`` is a piece's value. Length 0 means the capacity is left unused.
    """
    best_values = np.zeros(len(prices))
    first_lengths = [0] * len(prices)
    masked_prices = np.where(prices > 0, prices, -np.inf)
    for capacity in range(1, len(prices)):
        values = masked_prices[capacity:0:-1] + best_values[:capacity]
        choice = int(values.argmax())
        if values[choice] > 0:
            best_values[capacity], first_lengths[capacity] = (
                values[choice],
                capacity - choice,
            )
    return best_values, first_lengths


def solve_relaxation(demand: np.ndarray, step: float, sharpness: float) -> Counter:
    """Return fractional configuration counts that cover ``demand[length]`` pieces of each length.

    Uses multiplicative weights: each length is priced at its size times a weight that decays
    exponentially with ``sharpness`` times the fraction of its demand covered. One knapsack table
    gives the best configuration containing each length. Each near-optimal configuration then
    covers up to a further fraction ``step`` of the demand for its scarcest length.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    demand_scale = np.maximum(demand, 1).astype(float)
    remaining = demand.astype(float)
    solution = Counter()
    while remaining.any():
        prices = np.where(
            remaining > 0, lengths * np.exp(sharpness * remaining / demand_scale), 0
        )
        best_values, first_lengths = solve_knapsack(prices)
        value_by_length = np.where(remaining > 0, prices + best_values[::-1], 0)
        min_value = best_values[capacity] * np.exp(-sharpness * step)
        for length in sorted(
            np.flatnonzero(value_by_length >= min_value).tolist(), reverse=True
        ):
            pieces, free_space = Counter([length]), capacity - length
            while first_lengths[free_space]:
                pieces[first_lengths[free_space]] += 1
                free_space -= first_lengths[free_space]
            if (
                sum(prices[size] * copies for size, copies in pieces.items())
                < min_value
            ):
                continue
            increment = min(
                min(remaining[size], step * demand_scale[size]) / n
                for size, n in pieces.items()
            )
            solution[_to_configuration(pieces)] += increment
            for size, copies in pieces.items():
                remaining[size] -= increment * copies
                prices[size] *= np.exp(
                    -sharpness * increment * copies / demand_scale[size]
                )
                if remaining[size] < 1e-9 * demand_scale[size]:
                    remaining[size] = prices[size] = 0
    return solution


def _pack_best_fit(demand: list[int]) -> Counter:
    """Pack with best-fit decreasing: longest piece first, into the fullest sequence it fits.

    Identical sequences are filled in bulk, so runtime does not grow with the number of pieces.
    """
    capacity = len(demand) - 1
    bins_by_space: list[list[tuple[Configuration, int]]] = [[] for _ in demand]
    bins_by_space[capacity].append(((), sum(demand)))
    for length in range(capacity, 0, -1):
        remaining, free_space = demand[length], length
        while remaining:
            while not bins_by_space[free_space]:
                free_space += 1
            config, count = bins_by_space[free_space].pop()
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            if n_filled < count:
                bins_by_space[free_space].append((config, count - n_filled))
            bins_by_space[free_space - copies * length].append(
                ((*config, (length, copies)), n_filled)
            )
            remaining -= n_filled * copies
    plan = Counter()
    for config, count in (
        group for groups in bins_by_space[:capacity] for group in groups
    ):
        plan[config] += count
    return plan


def _round_solution(
    solution: Counter, demand: np.ndarray, threshold: float, max_waste: float
) -> Counter:
    """Round low-waste configuration counts to integers and pack the remainder with best fit."""
    remaining, plan = demand.tolist(), Counter()
    min_fill = (len(demand) - 1) * (1 - max_waste)
    solution = {
        config: count + 1e-6
        for config, count in solution.items()
        if _used_capacity(config) >= min_fill
    }
    floored = [(config, int(count)) for config, count in solution.items() if count >= 1]
    to_round_up = [
        config for config, count in solution.items() if count % 1 >= threshold
    ]
    to_round_up.sort(key=lambda config: -(solution[config] % 1))
    for config, count in floored + [(config, 1) for config in to_round_up]:
        if count := min(
            count, *(remaining[length] // copies for length, copies in config)
        ):
            plan[config] += count
            for length, copies in config:
                remaining[length] -= count * copies
    return plan + _pack_best_fit(remaining)


def plan_sequences(demand: np.ndarray) -> Counter:
    """Return sequence counts per configuration that exactly meet each ``demand[length]``.

    The capacity is ``len(demand) - 1``. Tries solver schedules and rounding settings until a plan
    wastes less than one sequence, which is optimal. Otherwise returns the best plan found.
    """
    total_tokens = sum(length * count for length, count in enumerate(demand.tolist()))
    lower_bound = -(-total_tokens // (len(demand) - 1))
    plans = []
    for step, sharpness in _SCHEDULES:
        solution = solve_relaxation(demand, step, sharpness)
        for threshold, max_waste in product(_ROUNDING_THRESHOLDS, _WASTE_ALLOWANCES):
            plans.append(_round_solution(solution, demand, threshold, max_waste))
            if plans[-1].total() == lower_bound:
                return plans[-1]
    return min(plans, key=Counter.total)
